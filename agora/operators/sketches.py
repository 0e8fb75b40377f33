"""Approximate answers with bounded memory: distinct counts, heavy hitters, quantiles.

* Distinct likers per question use a DataSketches HLL sketch per group: a
  few bytes while a question has few likers, at most 2^lg_k registers for the
  hottest question, and sketches merge across tasks.
* Heavy questions are counted exactly, one row per question, and compared with
  the total of those rows.
* Quantiles of likes per question use Spark's mergeable Greenwald-Khanna
  summary (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.metrics import question_num_likes
from agora.sources.forum import Forum
from agora.sources.steps import StepTables

# SQL for an exact check of the same quantities (DuckDB dialect).
EXACT_DISTINCT_LIKERS_SQL = """
SELECT question_id, count(DISTINCT author_id) AS estimated_likers FROM question_likes
WHERE question_id IS NOT NULL GROUP BY 1"""

DEFAULT_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_likers(forum: Forum, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL likers per non-NULL question id.

    Repeated likes hash to the same value and never raise the estimate. A
    question whose likes all have a NULL liker gets 0.
    """
    likes = forum.question_likes.filter(F.col("question_id").isNotNull())
    sketches = likes.groupBy("question_id").agg(
        F.hll_sketch_agg(F.col("author_id"), lg_k).alias("sketch"),
        F.count("author_id").alias("named"))
    return sketches.select(
        "question_id",
        F.when(F.col("named") == 0, F.lit(0))
        .otherwise(F.hll_sketch_estimate("sketch")).cast("long").alias("estimated_likers"))


def approx_heavy_questions(forum: Forum, share: float = 0.001) -> DataFrame:
    """Questions holding at least ``share`` of all distinct like ids with a question.

    Copies must be removed before likes can be counted; after that an exact
    count per question is as small as any summary, so no estimate is needed.
    """
    likes = (forum.question_likes.select("id", "question_id")
             .filter(F.col("question_id").isNotNull()).dropDuplicates(["id"]))
    counts = StepTables(likes.sparkSession, "heavy-questions").keep(
        likes.groupBy("question_id").agg(F.count(F.lit(1)).alias("estimated_likes")))
    total = counts.agg(F.sum("estimated_likes")).first()[0] or 0
    return counts.filter(F.col("estimated_likes") >= share * total)


def approx_like_count_quantiles(forum: Forum, probabilities=DEFAULT_PROBABILITIES,
                                accuracy: int = 100_000) -> DataFrame:
    """Approximate percentiles of likes per question, unliked questions counting 0.

    The rank error is at most N / ``accuracy``; results never decrease as p grows.
    """
    probs = [float(p) for p in probabilities]
    counts = question_num_likes(forum)
    summary = counts.agg(F.percentile_approx("number_of_likes", probs, accuracy).alias("q"))
    return summary.select(F.posexplode("q").alias("i", "likes")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("likes").cast("long"))
