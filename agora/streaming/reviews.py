"""Review submissions as a stream: cards, deduplicated copies, daily figures.

Late submissions are kept however late they arrive, so no watermark drops
them; the deduplicating jobs therefore keep every review id seen in their
state store (RocksDB, partitioned like the shuffle), which grows with the
number of reviews, not with their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.text import fold_name, review_card_columns
from agora.sources.schemas import EXPERTISE_PLACEHOLDER_VALUE
from agora.streaming.common import changelog_writer, latest_per_key, read_stream, run_available


def review_card_stream(spark: SparkSession, base_dir: str, out_dir: str,
                       timeout_s: float | None = None) -> DataFrame:
    """Append one display card per submission to ``out_dir/cards``; return the table.

    No deduplication and no event-time cutoff: redelivered, double-submitted
    and late rows each give a card. The file sink's commit log makes the
    append exactly-once across restarts.
    """
    cards = read_stream(spark, base_dir, "reviews").select(review_card_columns())
    query = (cards.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/cards")
             .trigger(availableNow=True).start(f"{out_dir}/cards"))
    run_available(query, timeout_s)
    return spark.read.parquet(f"{out_dir}/cards")


def review_dedup_stream(spark: SparkSession, base_dir: str, out_dir: str,
                        timeout_s: float | None = None) -> DataFrame:
    """Append each distinct review id once to ``out_dir/reviews``; return the table.

    Double submits carry new review ids and are kept.
    """
    unique = read_stream(spark, base_dir, "reviews").dropDuplicates(["review_id"])
    query = (unique.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out_dir}/_checkpoints/dedup")
             .trigger(availableNow=True).start(f"{out_dir}/reviews"))
    run_available(query, timeout_s)
    return spark.read.parquet(f"{out_dir}/reviews")


def review_daily_stream(spark: SparkSession, base_dir: str, out_dir: str,
                        timeout_s: float | None = None) -> DataFrame:
    """Running reviews, rated reviews and mean valid rating per submission day.

    Days are calendar days of ``submitted_at`` as stored (no time-zone shift).
    Copies count once; late rows update the day they belong to.
    """
    valid = F.col("rating").between(1, 5)
    daily = (read_stream(spark, base_dir, "reviews").dropDuplicates(["review_id"])
             .groupBy(F.to_date("submitted_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("reviews"), F.count(F.when(valid, 1)).alias("rated"),
                  F.avg(F.when(valid, F.col("rating"))).alias("avg_rating")))
    log = f"{out_dir}/daily_log"
    query = (daily.writeStream.outputMode("update").foreachBatch(changelog_writer(log))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/daily")
             .trigger(availableNow=True).start())
    run_available(query, timeout_s)
    return latest_per_key(daily, log, ["day"], ["reviews", "rated", "avg_rating"])


def review_expertise_drift(spark: SparkSession, base_dir: str, out_dir: str,
                           timeout_s: float | None = None) -> DataFrame:
    """Reviews per submission week and folded expertise, and their share of the week.

    Weeks start on Monday. The stream keeps the counts; shares follow from them
    when the table is read, so a late review corrects its whole week.
    """
    label = F.coalesce("expertise", F.lit(EXPERTISE_PLACEHOLDER_VALUE))
    weekly = (read_stream(spark, base_dir, "reviews").dropDuplicates(["review_id"])
              .groupBy(F.to_date(F.date_trunc("week", "submitted_at")).alias("week"), fold_name(label).alias("expertise"))
              .agg(F.count(F.lit(1)).alias("reviews")))
    log = f"{out_dir}/expertise_log"
    query = (weekly.writeStream.outputMode("update").foreachBatch(changelog_writer(log))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/expertise")
             .trigger(availableNow=True).start())
    run_available(query, timeout_s)
    counts = latest_per_key(weekly, log, ["week", "expertise"], ["reviews"])
    totals = counts.groupBy("week").agg(F.sum("reviews").alias("total"))
    return counts.join(totals, "week").select(
        "week", "expertise", "reviews", (F.col("reviews") / F.col("total")).alias("share"))


def approx_daily_reviewers(spark: SparkSession, base_dir: str, out_dir: str, lg_k: int = 14,
                           timeout_s: float | None = None) -> DataFrame:
    """Estimated distinct non-NULL reviewer names per submission day.

    Names are compared exactly (case and spaces matter; the blank name is a
    name, so hashes are counted: a sketch of strings skips blank ones). Each day keeps one HLL sketch in the state store, a few bytes per
    name while the day is small (where the estimate is exact) and at most
    2^lg_k registers (about 0.8% error at the default) once it is large.
    """
    daily = (read_stream(spark, base_dir, "reviews")
             .groupBy(F.to_date("submitted_at").alias("day"))
             .agg(F.hll_sketch_agg(F.when(F.col("name").isNotNull(), F.xxhash64("name")), lg_k).alias("sketch")))
    estimates = daily.select("day", F.hll_sketch_estimate("sketch").cast("long")
                             .alias("estimated_names"))
    log = f"{out_dir}/reviewers_log"
    query = (estimates.writeStream.outputMode("update").foreachBatch(changelog_writer(log))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/reviewers")
             .trigger(availableNow=True).start())
    run_available(query, timeout_s)
    return latest_per_key(estimates, log, ["day"], ["estimated_names"])


# The final tables of the streams above, stated as SQL over the whole table.
REVIEW_DEDUP_SQL = """
SELECT DISTINCT review_id, submitted_at, name, rating, expertise, review FROM reviews
"""

REVIEW_DAILY_SQL = """
WITH r AS (SELECT DISTINCT review_id, submitted_at, rating FROM reviews)
SELECT CAST(submitted_at AS DATE) AS day, count(*) AS reviews,
       count(CASE WHEN rating BETWEEN 1 AND 5 THEN 1 END) AS rated,
       avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating
FROM r GROUP BY 1
"""

REVIEW_EXPERTISE_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT review_id, submitted_at, expertise FROM reviews)
SELECT CAST(date_trunc('week', submitted_at) AS DATE) AS week,
       lower(trim(nfc_normalize(coalesce(expertise, 'Select Cooking Expertise')), chr(32) || chr(9) || chr(10) || chr(13) || chr(160)))
         AS expertise,
       count(*) AS reviews, count(*) / sum(count(*)) OVER (PARTITION BY week) AS share
FROM r GROUP BY 1, 2
"""
