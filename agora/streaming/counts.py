"""Edge rows as a stream: running like and follow counts and a live top-n board.

Exact repeated rows may arrive again in a later batch, so each stream drops
copies by edge id in its state store before counting; the count per question
is then a plain streaming aggregate, emitted in update mode to a changelog
table (see ``agora.streaming.common``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.session import path_exists
from agora.sources.forum import read_table
from agora.streaming.common import changelog_writer, latest_per_key, read_stream, run_available


def _edge_count_stream(spark: SparkSession, base_dir: str, table: str, out: str, out_dir: str,
                       timeout_s: float | None) -> DataFrame:
    counts = (read_stream(spark, base_dir, table).dropDuplicates(["id"])
              .filter(F.col("question_id").isNotNull())
              .groupBy("question_id").agg(F.count(F.lit(1)).alias(out)))
    log = f"{out_dir}/{table}_counts_log"
    query = (counts.writeStream.outputMode("update").foreachBatch(changelog_writer(log))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/{table}_counts")
             .trigger(availableNow=True).start())
    run_available(query, timeout_s)
    return latest_per_key(counts, log, ["question_id"], [out])


def like_count_stream(spark: SparkSession, base_dir: str, out_dir: str,
                      timeout_s: float | None = None) -> DataFrame:
    """Running distinct like ids per non-NULL question id; questions need not exist."""
    return _edge_count_stream(spark, base_dir, "question_likes", "number_of_likes", out_dir,
                              timeout_s)


def follow_count_stream(spark: SparkSession, base_dir: str, out_dir: str,
                        timeout_s: float | None = None) -> DataFrame:
    """Running distinct follow ids per non-NULL question id."""
    return _edge_count_stream(spark, base_dir, "question_follows", "number_of_follows", out_dir,
                              timeout_s)


def _board_writer(questions: DataFrame, path: str, n: int):
    """Rewrite the top-n board from the previous board and the counts this batch changed.

    Counts only grow, so a question outside the previous top n whose count
    did not change cannot enter it: the new board is the top n of the old
    board and the changed rows, at most n + batch rows per batch.
    """
    ids = questions.select("id").distinct()
    order = [F.col("number_of_likes").desc(), F.col("id").asc()]

    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        fresh = (changed.select(F.col("question_id").alias("id"), "number_of_likes")
                 .join(ids, "id", "left_semi"))
        last = None
        if path_exists(spark, path):
            log = spark.read.parquet(path)
            last = log.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if last is None:
            candidates = fresh
        else:
            old = (spark.read.parquet(path).filter(F.col("batch_id") == last)
                   .select("id", "number_of_likes"))
            candidates = old.join(fresh, "id", "left_anti").unionByName(fresh)
        top = candidates.orderBy(*order).limit(n)
        board = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
        (board.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return write


def most_liked_stream(spark: SparkSession, base_dir: str, out_dir: str, n: int = 10,
                      timeout_s: float | None = None) -> DataFrame:
    """A live board of the n most liked existing questions, rewritten per batch.

    ``questions`` is read as a table; likes stream in with copies dropped.
    Ties go to the lower id. The final board equals the batch ranking over
    the whole like table.
    """
    questions = read_table(spark, base_dir, "questions")
    counts = (read_stream(spark, base_dir, "question_likes").dropDuplicates(["id"])
              .filter(F.col("question_id").isNotNull())
              .groupBy("question_id").agg(F.count(F.lit(1)).alias("number_of_likes")))
    path = f"{out_dir}/board_log"
    query = (counts.writeStream.outputMode("update").foreachBatch(_board_writer(questions, path, n))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/board")
             .trigger(availableNow=True).start())
    run_available(query, timeout_s)
    log = spark.read.schema("id long, number_of_likes long, rank long, batch_id long").parquet(path)
    last = log.agg(F.max("batch_id")).first()[0]
    board = F.broadcast(log.filter(F.col("batch_id") == F.lit(last)).select("rank", "id",
                                                                     "number_of_likes"))
    text = questions.select("id", "title", "body", "author_id")
    return (text.join(board, "id").dropDuplicates(["id"])
            .select("rank", "id", "title", "body", "author_id", "number_of_likes"))


# The final tables of the count streams, stated as SQL over the whole table.
LIKE_COUNT_SQL = """
SELECT question_id, count(DISTINCT id) AS number_of_likes FROM question_likes
WHERE question_id IS NOT NULL GROUP BY question_id
"""

FOLLOW_COUNT_SQL = """
SELECT question_id, count(DISTINCT id) AS number_of_follows FROM question_follows
WHERE question_id IS NOT NULL GROUP BY question_id
"""
