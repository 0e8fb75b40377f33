"""Forum analytics on Spark DataFrames.

The library answers questions about a question-and-answer forum (members,
questions, threaded replies, follows and likes) and a stream of review form
submissions. Every operator takes DataFrames and returns a lazy DataFrame, so
one call answers for a whole table of keys in one Spark job.

Layout:

* ``agora.sources``   declared schemas, typed readers and writers.
* ``agora.functions`` column expressions shared by operators.
* ``agora.operators`` lookups, joins, counts, rankings, checks, writes,
  thread walks, graph jobs, sketches and models.
* ``agora.plans``     composed reports and ready-to-run jobs over a folder of
  Parquet tables.
* ``agora.streaming`` Structured Streaming jobs with checkpoints.
"""

from agora.sources.forum import Forum, load_forum

__all__ = ["Forum", "load_forum"]
