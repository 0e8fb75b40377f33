"""Review form submissions: display cards, the feed, validation and summaries.

The page's script formats one submission at a time; here the same mapping
runs over a whole table (or stream, see ``agora.streaming.reviews``) with
built-in column expressions, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.text import review_card_columns
from agora.plans.ordering import rank_all, rank_top, with_prefix_max
from agora.sources.schemas import EXPERTISE_CHOICES

# SQL for the same answers, used to test the operators (DuckDB dialect).
_CARDS = """
SELECT review_id, submitted_at, coalesce(name, '') || '_review' AS card_id,
       coalesce(name, '') AS name,
       'Rating: ' || CAST(coalesce(rating, 1) AS VARCHAR) AS rating_label,
       'Expertise: ' || CASE WHEN coalesce(expertise, 'Select Cooking Expertise')
                                  = 'Select Cooking Expertise'
                             THEN 'Select Cooking Experise' ELSE expertise END AS expertise_label,
       coalesce(review, '') AS review
FROM reviews"""
REVIEW_CARDS_SQL = _CARDS
REVIEW_FEED_SQL = f"""
SELECT row_number() OVER (ORDER BY submitted_at DESC, review_id DESC) AS feed_rank, c.*
FROM ({_CARDS}) c"""
REVIEW_FEED_PAGE_SQL = f"SELECT * FROM ({REVIEW_FEED_SQL}) f WHERE feed_rank <= {{n}}"
REVIEW_RATING_SUMMARY_SQL = """
SELECT expertise, count(*) AS reviews, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
FROM (SELECT DISTINCT * FROM reviews) GROUP BY expertise"""
REVIEW_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT review_id, name, review, rating, expertise FROM reviews),
     t AS (SELECT review_id, list_sort(list_filter([
             CASE WHEN name IS NULL THEN 'name_null' END,
             CASE WHEN review IS NULL THEN 'review_null' END,
             CASE WHEN rating IS NULL THEN 'rating_null' END,
             CASE WHEN rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
                  THEN 'rating_out_of_range' END,
             CASE WHEN expertise IS NOT NULL AND expertise NOT IN
                  ('Sometimes Cook', 'Cook Everyday', 'Cooking is a Hobby', 'Professional Chef')
                  THEN 'expertise_unknown' END], lambda x: x IS NOT NULL)) AS reasons FROM r)
SELECT review_id, reasons FROM t WHERE len(reasons) > 0"""
REVIEW_LATE_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT review_id, submitted_at FROM reviews),
     s AS (SELECT review_id, submitted_at,
                  max(submitted_at) OVER (ORDER BY review_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS seen_at FROM r)
SELECT review_id, submitted_at, seen_at,
       CAST(epoch_us(seen_at) - epoch_us(submitted_at) AS BIGINT) AS delay_us
FROM s WHERE epoch_us(seen_at) - epoch_us(submitted_at) > {threshold_us}"""

def feed_order():
    """Newest first; equal times go to the higher review id."""
    return [F.col("submitted_at").desc(), F.col("review_id").desc()]
CARD_COLUMNS = ["review_id", "submitted_at", "card_id", "name", "rating_label",
                "expertise_label", "review"]


def review_cards(reviews: DataFrame) -> DataFrame:
    """One display card per stored submission; copies each give a card."""
    return reviews.select(review_card_columns())


def review_feed(reviews: DataFrame) -> DataFrame:
    """All cards newest first with a 1-based ``feed_rank``.

    Equal times go to the higher review id. The rank over the whole feed is
    computed with partitioned numbering, not a one-task window.
    """
    ranked = rank_all(review_cards(reviews), feed_order(), "feed_rank")
    return ranked.select("feed_rank", *CARD_COLUMNS)


def review_feed_page(reviews: DataFrame, n: int = 20) -> DataFrame:
    """The first page of the feed: the ``n`` newest cards (a top-n, not a full sort)."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError("n must be a non-negative integer")
    return rank_top(review_cards(reviews), feed_order(), n, "feed_rank").select(
        "feed_rank", *CARD_COLUMNS)


def validation_reasons():
    """Why the form could not have produced a row, sorted; empty when valid."""
    rating = F.col("rating")
    return F.array_sort(F.filter(F.array(
        F.when(F.col("name").isNull(), F.lit("name_null")),
        F.when(F.col("review").isNull(), F.lit("review_null")),
        F.when(rating.isNull(), F.lit("rating_null")),
        F.when(rating.isNotNull() & ~rating.between(1, 5), F.lit("rating_out_of_range")),
        F.when(F.col("expertise").isNotNull() & ~F.col("expertise").isin(list(EXPERTISE_CHOICES)),
               F.lit("expertise_unknown")),
    ), lambda r: r.isNotNull()))


def review_validation(reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split submissions into accepted rows and a quarantine with reasons.

    Returns (flags, accepted, quarantine): one flag row per review id with at
    least one reason, the rows without reasons, and the flagged rows with
    their reasons. Copies collapse to one row.
    """
    tagged = reviews.dropDuplicates(["review_id"]).withColumn("reasons", validation_reasons())
    flagged = F.size("reasons") > 0
    quarantine = tagged.filter(flagged)
    accepted = tagged.filter(~flagged).drop("reasons")
    return quarantine.select("review_id", "reasons"), accepted, quarantine


def review_rating_summary(reviews: DataFrame) -> DataFrame:
    """Reviews and mean valid rating per stored expertise value (NULL is a group)."""
    valid = F.col("rating").between(1, 5)
    return (reviews.select("review_id", "expertise", "rating").dropDuplicates(["review_id"])
            .groupBy("expertise")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(valid, 1)).alias("rated"),
                 F.avg(F.when(valid, F.col("rating"))).alias("avg_rating")))


def review_late_arrivals(reviews: DataFrame, threshold_us: int = 3_600_000_000) -> DataFrame:
    """Submissions whose time is over ``threshold_us`` before the latest time already seen.

    Arrival order is ascending review id. ``seen_at`` is the running maximum
    of earlier submissions, computed partition by partition.
    """
    arrivals = reviews.select("review_id", "submitted_at").dropDuplicates(["review_id"])
    scanned = with_prefix_max(arrivals, [F.col("review_id").asc()], "submitted_at", "seen_at")
    delay = F.timestamp_diff("MICROSECOND", F.col("submitted_at"), F.col("seen_at"))
    return (scanned.withColumn("delay_us", delay)
            .filter(F.col("delay_us") > F.lit(threshold_us))
            .select("review_id", "submitted_at", "seen_at", F.col("delay_us").cast("long")))
