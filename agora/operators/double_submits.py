"""Reviews sent again within moments, found as runs of equal content.

All submissions of repeated content are sorted once by content and time over
the whole table. A run starts where the row before has other content or is too
old, and every row belongs to the last start at or before it. Both are running
maxima over the sorted rows, so one text sent by a third of all visitors is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.plans.ordering import with_prefix_max

CONTENT = ("name", "rating", "expertise", "review")
DEFAULT_GAP_US = 60_000_000

# SQL for the same answer, used to test the operator (DuckDB dialect).
DOUBLE_SUBMITS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
     s AS (SELECT *, coalesce(submitted_at - lag(submitted_at) OVER w > to_microseconds({gap_us}), true) AS starts
           FROM r WINDOW w AS (PARTITION BY name, rating, expertise, review ORDER BY submitted_at, review_id)),
     n AS (SELECT *, count(*) FILTER (starts) OVER w AS run
           FROM s WINDOW w AS (PARTITION BY name, rating, expertise, review ORDER BY submitted_at, review_id)),
     f AS (SELECT review_id, starts, first_value(review_id) OVER w AS first_id,
                  submitted_at - first_value(submitted_at) OVER w AS delay
           FROM n WINDOW w AS (PARTITION BY name, rating, expertise, review, run ORDER BY submitted_at, review_id))
SELECT review_id, first_id, epoch_us(delay) AS delay_us FROM f WHERE NOT starts"""


def review_double_submits(reviews: DataFrame, gap_us: int = DEFAULT_GAP_US) -> DataFrame:
    """Submissions that continue a run: ``review_id``, ``first_id`` and ``delay_us``.

    Content is equal if name, rating, expertise and review are, NULLs included.
    A submission continues the run of the one before it, by time and then id,
    if it came at most ``gap_us`` microseconds later. ``first_id`` starts the run
    and ``delay_us`` is the time since then.
    """
    # A hash skips NULLs, so which columns are NULL is hashed as well.
    content = [F.concat(*[F.col(c).isNull().cast("string") for c in CONTENT]), *CONTENT]
    rows = (reviews.select("review_id", "submitted_at", F.xxhash64(*content).alias("h1"),
                           F.xxhash64(F.lit(1), *content).alias("h2")).dropDuplicates(["review_id"]))
    repeated = rows.groupBy("h1", "h2").count().filter("count > 1").select("h1", "h2")
    order = ["h1", "h2", "submitted_at", "review_id"]
    rows = rows.join(repeated, ["h1", "h2"], "left_semi").withColumn("place", F.struct(*order))
    before = with_prefix_max(rows, order, "place", "before")
    waited = F.timestamp_diff("MICROSECOND", F.col("before.submitted_at"), F.col("submitted_at"))
    continues = F.coalesce((F.col("before.h1") == F.col("h1")) & (F.col("before.h2") == F.col("h2"))
                           & (waited <= gap_us), F.lit(False))
    marked = before.withColumn("start", F.when(~continues, F.col("place")))
    first = with_prefix_max(marked, order, "start", "first").filter(F.col("start").isNull())
    return first.select(
        "review_id", F.col("first.review_id").alias("first_id"),
        F.timestamp_diff("MICROSECOND", F.col("first.submitted_at"), F.col("submitted_at")).alias("delay_us"))
