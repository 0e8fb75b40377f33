"""Who likes and follows whom: self-likes, mutual likes and follow notifications.

Joins here are keyed so that a hot question does not become a hot join
partition: self-likes join on the (question, member) pair, and follow
notifications are computed from per-question reply totals instead of
pairing every follower with every reply of a popular question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.forum import Forum

# SQL for the same answers, used to test the operators (DuckDB dialect).
SELF_LIKES_SQL = """
WITH l AS (SELECT DISTINCT id, author_id, question_id FROM question_likes),
     q AS (SELECT DISTINCT id, author_id FROM questions)
SELECT l.author_id AS user_id, count(DISTINCT l.id) AS self_likes,
       count(DISTINCT l.question_id) AS questions
FROM l JOIN q ON l.question_id = q.id AND l.author_id = q.author_id GROUP BY 1"""
MUTUAL_LIKES_SQL = """
WITH l AS (SELECT DISTINCT id, author_id, question_id FROM question_likes),
     q AS (SELECT DISTINCT id, author_id FROM questions WHERE author_id IS NOT NULL),
     d AS (SELECT l.author_id AS src, q.author_id AS dst, count(DISTINCT l.id) AS n
           FROM l JOIN q ON l.question_id = q.id
           WHERE l.author_id IS NOT NULL AND l.author_id <> q.author_id GROUP BY 1, 2)
SELECT a.src AS user_a, a.dst AS user_b, a.n AS likes_a_to_b, b.n AS likes_b_to_a
FROM d a JOIN d b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""
FOLLOW_REPLY_COUNTS_SQL = """
WITH f AS (SELECT DISTINCT author_id AS user_id, question_id FROM question_follows
           WHERE author_id IS NOT NULL AND question_id IS NOT NULL),
     r AS (SELECT DISTINCT id, question_id, author_id FROM replies)
SELECT f.user_id, count(DISTINCT f.question_id) AS followed,
       count(DISTINCT r.id) FILTER (WHERE r.author_id IS NULL OR r.author_id <> f.user_id)
         AS replies_by_others
FROM f LEFT JOIN r ON r.question_id = f.question_id GROUP BY 1"""


def self_likes(forum: Forum) -> DataFrame:
    """Per member: likes given to their own questions and how many such questions."""
    likes = forum.question_likes.select("id", "author_id", "question_id").dropDuplicates(["id"])
    owners = (forum.questions.select(F.col("id").alias("question_id"), "author_id")
              .filter(F.col("author_id").isNotNull()).distinct())
    return (likes.join(owners, ["question_id", "author_id"])
            .groupBy(F.col("author_id").alias("user_id"))
            .agg(F.countDistinct("id").alias("self_likes"),
                 F.countDistinct("question_id").alias("questions")))


def like_flows(forum: Forum) -> DataFrame:
    """(src, dst, likes): distinct like ids from member src on questions written by dst.

    Likes are first counted per (question, liker), so each hot question is a
    handful of rows per task when it meets the question table.
    """
    per_pair = (forum.question_likes.filter(F.col("author_id").isNotNull()
                                            & F.col("question_id").isNotNull())
                .select("id", "author_id", "question_id").dropDuplicates(["id"])
                .groupBy("question_id", F.col("author_id").alias("src"))
                .agg(F.count(F.lit(1)).alias("likes")))
    owners = (forum.questions.select(F.col("id").alias("question_id"), F.col("author_id").alias("dst"))
              .filter(F.col("dst").isNotNull()).dropDuplicates(["question_id"]))
    return (per_pair.join(owners, "question_id").filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.sum("likes").alias("likes")))


def mutual_likes(forum: Forum) -> DataFrame:
    """Pairs of distinct members who each like at least one question of the other."""
    flows = like_flows(forum)
    forward = flows.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("user_a"), F.col("dst").alias("user_b"),
        F.col("likes").alias("likes_a_to_b"))
    backward = flows.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("user_a"), F.col("src").alias("user_b"),
        F.col("likes").alias("likes_b_to_a"))
    return forward.join(backward, ["user_a", "user_b"]).select(
        "user_a", "user_b", F.col("likes_a_to_b").cast("long"), F.col("likes_b_to_a").cast("long"))


def follow_reply_counts(forum: Forum) -> DataFrame:
    """Per following member: questions followed and replies by others on them.

    replies_by_others = (replies on followed questions) - (the member's own
    replies on them), so no follower is ever paired with every reply of a
    popular question; NULL reply authors count as others.
    """
    follows = (forum.question_follows.filter(F.col("author_id").isNotNull()
                                             & F.col("question_id").isNotNull())
               .select(F.col("author_id").alias("user_id"), "question_id").distinct())
    replies = forum.replies.select("id", "question_id", "author_id").dropDuplicates(["id"])
    totals = replies.groupBy("question_id").agg(F.count(F.lit(1)).alias("all_replies"))
    own = (replies.filter(F.col("author_id").isNotNull())
           .groupBy("question_id", F.col("author_id").alias("user_id"))
           .agg(F.count(F.lit(1)).alias("own_replies")))
    joined = follows.join(totals, "question_id", "left").join(own, ["question_id", "user_id"],
                                                              "left")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("followed"),
        (F.sum(F.coalesce("all_replies", F.lit(0))) - F.sum(F.coalesce("own_replies", F.lit(0))))
        .cast("long").alias("replies_by_others"))
