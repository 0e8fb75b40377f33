"""Keep a table of like counts per question up to date with batches of new likes.

Each batch of likes is counted into a partition of its own, next to the counts
that the table started with. Readers add the partitions up. A batch merged again
replaces its partition, so it counts once however often it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from agora.sources.additions import batch_fingerprint, read_batches, write_batch

COUNTS = StructType().add("question_id", LongType()).add("number_of_likes", LongType())
START = "start"


def create_count_table(likes: DataFrame, root: str) -> None:
    """Start the table in a new folder: distinct like ids per non-NULL question_id."""
    counts = (likes.filter(F.col("question_id").isNotNull())
              .groupBy("question_id").agg(F.countDistinct("id").alias("number_of_likes")))
    write_batch(counts, root, START)


def merge_like_batch(root: str, batch: DataFrame, batch_id: str | None = None) -> None:
    """Merge one batch of (question_id) like rows, replacing what it added before.

    The batch id defaults to a fingerprint of its rows.
    """
    added = (batch.filter(F.col("question_id").isNotNull())
             .groupBy("question_id").agg(F.count(F.lit(1)).alias("number_of_likes")))
    write_batch(added, root, batch_id or batch_fingerprint(batch))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per question: question_id and number_of_likes."""
    return (read_batches(spark, root, COUNTS).groupBy("question_id")
            .agg(F.sum("number_of_likes").alias("number_of_likes")))


def like_drafts(edge_drafts: DataFrame) -> DataFrame:
    """The like rows of a draft batch: kind exactly 'like', question_id present."""
    return (edge_drafts.filter((F.col("kind") == F.lit("like")) & F.col("question_id").isNotNull())
            .select("seq", "question_id", "author_id"))


def like_counts_merge(spark: SparkSession, likes: DataFrame, edge_drafts: DataFrame,
                      root: str) -> DataFrame:
    """Create the count table, merge the like drafts and read the merged table back."""
    create_count_table(likes, root)
    merge_like_batch(root, like_drafts(edge_drafts))
    return read_counts(spark, root)


# SQL for the same answer, used to test the operator (DuckDB dialect).
LIKE_COUNTS_MERGE_SQL = """
WITH stored AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes
                WHERE question_id IS NOT NULL GROUP BY 1),
     batch AS (SELECT question_id, count(*) AS n FROM edge_drafts
               WHERE kind = 'like' AND question_id IS NOT NULL GROUP BY 1)
SELECT coalesce(s.question_id, b.question_id) AS question_id,
       coalesce(s.n, 0) + coalesce(b.n, 0) AS number_of_likes
FROM stored s FULL OUTER JOIN batch b ON s.question_id = b.question_id"""
