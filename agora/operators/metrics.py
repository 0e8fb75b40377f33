"""Counts and averages over the edge and reply tables.

Counting always happens before any join: partial aggregation on the map side
collapses a hot question's millions of edges to one row per task before the
shuffle, so skew never reaches a join. Counts are of distinct edge ids,
which makes re-delivered copies count once without a separate dedup pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import check_key, key_equals, receiver_ids
from agora.sources.forum import Forum

# SQL for the same answers, used to test the operators (DuckDB dialect).
NUM_LIKES_FOR_QUESTION_SQL = """
SELECT CAST({question_id} AS BIGINT) AS question_id, count(DISTINCT id) AS number_of_likes
FROM question_likes WHERE question_id = {question_id}"""
QUESTION_NUM_LIKES_SQL = """
SELECT q.id AS question_id, coalesce(c.n, 0) AS number_of_likes
FROM (SELECT DISTINCT id FROM questions) q
LEFT JOIN (SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY 1) c
  ON q.id = c.question_id"""
QUESTION_NUM_FOLLOWS_SQL = """
SELECT q.id AS question_id, coalesce(c.n, 0) AS number_of_follows
FROM (SELECT DISTINCT id FROM questions) q
LEFT JOIN (SELECT question_id, count(DISTINCT id) AS n FROM question_follows GROUP BY 1) c
  ON q.id = c.question_id"""
USER_AVERAGE_KARMA_SQL = """
WITH c AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY 1),
     q AS (SELECT DISTINCT id, author_id FROM questions),
     k AS (SELECT q.author_id, avg(coalesce(c.n, 0)) AS karma
           FROM q LEFT JOIN c ON q.id = c.question_id GROUP BY 1)
SELECT u.id AS user_id, k.karma AS average_karma
FROM (SELECT DISTINCT id FROM users) u LEFT JOIN k ON u.id = k.author_id"""
QUESTION_REPLY_STATS_SQL = """
WITH r AS (SELECT DISTINCT id, question_id, author_id, parent_id FROM replies),
     s AS (SELECT question_id, count(*) AS replies,
                  count(*) FILTER (WHERE parent_id IS NULL) AS top_level,
                  count(DISTINCT author_id) AS participants
           FROM r GROUP BY 1)
SELECT q.id AS question_id, coalesce(s.replies, 0) AS replies,
       coalesce(s.top_level, 0) AS top_level, coalesce(s.participants, 0) AS participants
FROM (SELECT DISTINCT id FROM questions) q LEFT JOIN s ON q.id = s.question_id"""


def edge_counts(edges: DataFrame, out: str, key: str = "question_id") -> DataFrame:
    """Distinct edge ids per non-NULL ``key``: one row per key with a count."""
    return (edges.select("id", key).filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.countDistinct("id").alias(out)))


def _per_question(questions: DataFrame, counts: DataFrame, out: str) -> DataFrame:
    ids = receiver_ids(questions, "question_id").distinct()
    return (ids.join(counts, "question_id", "left")
            .select("question_id", F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out)))


def num_likes_for_question(forum: Forum, question_id) -> DataFrame:
    """Like rows for one question id: always exactly one row, 0 when none.

    Likes by NULL, missing or repeated members all count; the question need
    not exist.
    """
    question_id = check_key(question_id, "question_id")
    return (forum.question_likes.filter(key_equals("question_id", question_id))
            .agg(F.countDistinct("id").alias("number_of_likes"))
            .select(F.lit(question_id).cast("long").alias("question_id"), "number_of_likes"))


def question_num_likes(forum: Forum, questions: DataFrame | None = None) -> DataFrame:
    """Like count of every receiver question, 0 for unliked ones."""
    receivers = forum.questions if questions is None else questions
    return _per_question(receivers, edge_counts(forum.question_likes, "number_of_likes"),
                         "number_of_likes")


def question_num_follows(forum: Forum, questions: DataFrame | None = None) -> DataFrame:
    """Follow count of every receiver question, 0 for unfollowed ones."""
    receivers = forum.questions if questions is None else questions
    return _per_question(receivers, edge_counts(forum.question_follows, "number_of_follows"),
                         "number_of_follows")


def author_karma(forum: Forum) -> DataFrame:
    """Per non-NULL author: distinct questions written, likes received, mean likes.

    Unliked questions count as 0. Authors need not exist in users.
    """
    likes = edge_counts(forum.question_likes, "n").withColumnRenamed("question_id", "id")
    written = (forum.questions.select("id", "author_id").filter(F.col("author_id").isNotNull())
               .dropDuplicates(["id"]))
    return (written.join(likes, "id", "left")
            .groupBy(F.col("author_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("questions"),
                 F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("likes_received"),
                 F.avg(F.coalesce(F.col("n"), F.lit(0)).cast("double")).alias("average_karma")))


def user_average_karma(forum: Forum, users: DataFrame | None = None,
                       empty: float | None = None) -> DataFrame:
    """Mean likes received per question written, for each receiver member.

    A member without questions gets ``empty``: NULL by default, because NaN
    would sort above every real score; pass ``float('nan')`` for 0/0.
    """
    receivers = forum.users if users is None else users
    ids = receiver_ids(receivers, "user_id").distinct()
    karma = ids.join(author_karma(forum).select("user_id", "average_karma"), "user_id", "left")
    if empty is not None:
        karma = karma.withColumn("average_karma",
                                 F.coalesce(F.col("average_karma"), F.lit(float(empty))))
    return karma.select("user_id", "average_karma")


def question_reply_stats(forum: Forum, questions: DataFrame | None = None) -> DataFrame:
    """Per question: replies, top-level replies and distinct reply authors (0 when none)."""
    receivers = forum.questions if questions is None else questions
    stats = (forum.replies.select("id", "question_id", "author_id", "parent_id")
             .dropDuplicates(["id"])
             .groupBy("question_id")
             .agg(F.count(F.lit(1)).alias("replies"),
                  F.count(F.when(F.col("parent_id").isNull(), 1)).alias("top_level"),
                  F.countDistinct("author_id").alias("participants")))
    ids = receiver_ids(receivers, "question_id").distinct()
    return ids.join(stats, "question_id", "left").select(
        "question_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                         for c in ("replies", "top_level", "participants")])
