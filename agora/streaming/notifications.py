"""Notification lists kept current from two streams: follows and replies.

Pairing every follower of a popular question with every reply to it would give
followers times replies rows. Instead one state per question and member holds
whether the member follows and what they replied. A member's notifications are
all replies to the question less their own, and the newest reply is the newest
of the last replier or, if that is the member, of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.streaming.common import changelog_writer, latest_per_key, read_stream, run_available

ACTIVITY = ["follows", "replies", "last_reply_id"]
RESULT = ["replies", "last_reply_id", "last_author_id"]

# The final table of the stream, stated as SQL over the whole tables.
FOLLOW_NOTIFICATIONS_SQL = """
WITH f AS (SELECT DISTINCT author_id, question_id FROM question_follows
           WHERE author_id IS NOT NULL AND question_id IS NOT NULL),
     r AS (SELECT DISTINCT id, question_id, author_id FROM replies),
     p AS (SELECT f.author_id AS user_id, f.question_id, r.id, r.author_id,
                  count(*) OVER (PARTITION BY f.author_id, f.question_id) AS replies,
                  row_number() OVER (PARTITION BY f.author_id, f.question_id ORDER BY r.id DESC) AS pos
           FROM f JOIN r ON r.question_id = f.question_id AND r.author_id IS DISTINCT FROM f.author_id)
SELECT user_id, question_id, replies, id AS last_reply_id, author_id AS last_author_id FROM p WHERE pos = 1"""


def notifications(activity: DataFrame) -> DataFrame:
    """Notifications of all followers, from one ``activity`` row per question and member.

    The member of replies without an author is NULL; they notify everyone.
    """
    replied = activity.filter("replies > 0").select(
        "question_id", "replies", F.struct("last_reply_id", F.col("user_id").alias("last_author_id")).alias("last"))
    newest = replied.groupBy("question_id").agg(F.sum("replies").alias("total"), F.max("last").alias("last"))
    second = (replied.join(newest.select("question_id", F.col("last").alias("newest")), "question_id")
              .filter(F.col("last.last_reply_id") < F.col("newest.last_reply_id"))
              .groupBy("question_id").agg(F.max("last").alias("second")))
    followers = activity.filter("follows AND user_id IS NOT NULL").select(
        "user_id", "question_id", F.col("replies").alias("own"))
    is_own = F.col("last.last_author_id").eqNullSafe(F.col("user_id"))
    return (followers.join(newest.join(second, "question_id", "left"), "question_id")
            .filter(F.col("total") > F.col("own"))
            .withColumn("shown", F.when(is_own, F.col("second")).otherwise(F.col("last")))
            .select("user_id", "question_id", (F.col("total") - F.col("own")).alias("replies"), "shown.*"))


def follow_notifications(spark: SparkSession, base_dir: str, out_dir: str, timeout_s: float | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per member and followed question with a reply by someone else.

    Both tables stream in, in any order. Each batch writes the activity it
    changed and the notifications of the questions concerned to partitions of
    its own, so a batch that runs again replaces itself.
    """
    follows = (read_stream(spark, base_dir, "question_follows", max_files_per_trigger)
               .filter("author_id IS NOT NULL AND question_id IS NOT NULL")
               .select("question_id", "author_id", F.lit(None).cast("long").alias("reply_id")))
    replies = (read_stream(spark, base_dir, "replies", max_files_per_trigger).dropDuplicates(["id"])
               .select("question_id", "author_id", F.col("id").alias("reply_id")))
    activity = (follows.unionByName(replies).groupBy("question_id", F.col("author_id").alias("user_id"))
                .agg(F.max(F.col("reply_id").isNull()).alias("follows"), F.count("reply_id").alias("replies"),
                     F.max("reply_id").alias("last_reply_id")))
    log, result_log = f"{out_dir}/activity_log", f"{out_dir}/notifications_log"
    write_activity, write_result = changelog_writer(log), changelog_writer(result_log)

    def update(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        write_activity(changed, batch_id)
        known = latest_per_key(changed, log, ["question_id", "user_id"], ACTIVITY, batch_id)
        concerned = known.join(changed.select("question_id").distinct(), "question_id", "left_semi")
        write_result(notifications(concerned), batch_id)
        changed.unpersist()

    query = (activity.writeStream.outputMode("update").foreachBatch(update)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/notifications")
             .trigger(availableNow=True).start())
    run_available(query, timeout_s)
    empty = spark.createDataFrame([], "user_id long, question_id long, replies long, last_reply_id long, last_author_id long")
    return latest_per_key(empty, result_log, ["user_id", "question_id"], RESULT)
