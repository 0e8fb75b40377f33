"""Composed profile reports: one row per member or per question.

Each report aggregates every source table to one row per key first (partial
aggregation absorbs hot keys), and only then joins the small per-key
aggregates onto the member or question list. All aggregates are keyed and
hash-partitioned the same way, so the final joins reuse that partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.metrics import author_karma, edge_counts
from agora.sources.forum import Forum

# SQL for the same answers, used to test the reports (DuckDB dialect).
USER_ACTIVITY_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT id, name FROM users),
     q AS (SELECT author_id, count(DISTINCT id) AS n FROM questions GROUP BY 1),
     r AS (SELECT author_id, count(DISTINCT id) AS n FROM replies GROUP BY 1),
     f AS (SELECT author_id, count(DISTINCT id) AS n FROM question_follows GROUP BY 1),
     l AS (SELECT author_id, count(DISTINCT id) AS n FROM question_likes GROUP BY 1),
     c AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY 1),
     k AS (SELECT qq.author_id, sum(coalesce(c.n, 0)) AS received, avg(coalesce(c.n, 0)) AS karma
           FROM (SELECT DISTINCT id, author_id FROM questions) qq
           LEFT JOIN c ON c.question_id = qq.id GROUP BY 1)
SELECT u.id AS user_id, u.name, coalesce(q.n, 0) AS questions, coalesce(r.n, 0) AS replies,
       coalesce(f.n, 0) AS follows_given, coalesce(l.n, 0) AS likes_given,
       CAST(coalesce(k.received, 0) AS BIGINT) AS likes_received, k.karma AS average_karma
FROM u LEFT JOIN q ON q.author_id = u.id LEFT JOIN r ON r.author_id = u.id
LEFT JOIN f ON f.author_id = u.id LEFT JOIN l ON l.author_id = u.id
LEFT JOIN k ON k.author_id = u.id"""
QUESTION_ENGAGEMENT_SQL = """
WITH q AS (SELECT DISTINCT id, title, author_id FROM questions),
     u AS (SELECT DISTINCT id, name FROM users),
     l AS (SELECT question_id, count(DISTINCT id) AS n, count(DISTINCT author_id) AS d
           FROM question_likes GROUP BY 1),
     f AS (SELECT question_id, count(DISTINCT id) AS n FROM question_follows GROUP BY 1),
     r AS (SELECT question_id, count(DISTINCT id) AS n, count(DISTINCT author_id) AS d
           FROM replies GROUP BY 1)
SELECT q.id AS question_id, q.title, q.author_id, u.name AS author_name,
       coalesce(l.n, 0) AS likes, coalesce(l.d, 0) AS distinct_likers,
       coalesce(f.n, 0) AS follows, coalesce(r.n, 0) AS replies, coalesce(r.d, 0) AS participants
FROM q LEFT JOIN u ON u.id = q.author_id LEFT JOIN l ON l.question_id = q.id
LEFT JOIN f ON f.question_id = q.id LEFT JOIN r ON r.question_id = q.id"""
UNANSWERED_QUESTIONS_SQL = """
WITH q AS (SELECT DISTINCT id, title, author_id FROM questions),
     l AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY 1),
     f AS (SELECT question_id, count(DISTINCT id) AS n FROM question_follows GROUP BY 1)
SELECT q.id AS question_id, q.title, q.author_id, coalesce(l.n, 0) AS likes,
       coalesce(f.n, 0) AS follows
FROM q LEFT JOIN l ON l.question_id = q.id LEFT JOIN f ON f.question_id = q.id
WHERE q.id NOT IN (SELECT question_id FROM replies WHERE question_id IS NOT NULL)"""


def _zero(cols: list[str]) -> list:
    return [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]


def _join_all(base: DataFrame, key: str, parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, part: acc.join(part, key, "left"), parts, base)


def user_activity_summary(forum: Forum) -> DataFrame:
    """Per member: questions and replies written, follows and likes given, likes received.

    ``average_karma`` is NULL for members without questions; counts are 0.
    """
    members = forum.users.select(F.col("id").alias("user_id"), "name").dropDuplicates(["user_id"])
    written = edge_counts(forum.questions, "questions", "author_id")
    answered = edge_counts(forum.replies, "replies", "author_id")
    followed = edge_counts(forum.question_follows, "follows_given", "author_id")
    liked = edge_counts(forum.question_likes, "likes_given", "author_id")
    parts = [p.withColumnRenamed("author_id", "user_id") for p in (written, answered, followed,
                                                                   liked)]
    karma = author_karma(forum).select("user_id", "likes_received", "average_karma")
    report = _join_all(members, "user_id", parts + [karma])
    return report.select("user_id", "name",
                         *_zero(["questions", "replies", "follows_given", "likes_given",
                                 "likes_received"]), "average_karma")


def _per_question_counts(forum: Forum) -> list[DataFrame]:
    likes = (forum.question_likes.select("id", "author_id", "question_id")
             .filter(F.col("question_id").isNotNull()).dropDuplicates(["id"])
             .groupBy("question_id").agg(F.count(F.lit(1)).alias("likes"),
                                         F.countDistinct("author_id").alias("distinct_likers")))
    follows = edge_counts(forum.question_follows, "follows")
    replies = (forum.replies.select("id", "author_id", "question_id")
               .filter(F.col("question_id").isNotNull()).dropDuplicates(["id"])
               .groupBy("question_id").agg(F.count(F.lit(1)).alias("replies"),
                                           F.countDistinct("author_id").alias("participants")))
    return [likes, follows, replies]


def question_engagement(forum: Forum) -> DataFrame:
    """Per question: author name, likes, distinct likers, follows, replies, participants."""
    questions = (forum.questions.select(F.col("id").alias("question_id"), "title", "author_id")
                 .dropDuplicates(["question_id"]))
    authors = forum.users.select(F.col("id").alias("author_id"),
                                 F.col("name").alias("author_name")).dropDuplicates(["author_id"])
    named = questions.join(authors, "author_id", "left")
    report = _join_all(named, "question_id", _per_question_counts(forum))
    return report.select("question_id", "title", "author_id", "author_name",
                         *_zero(["likes", "distinct_likers", "follows", "replies",
                                 "participants"]))


def unanswered_questions(forum: Forum) -> DataFrame:
    """Questions with no reply at all, with their like and follow counts."""
    questions = (forum.questions.select(F.col("id").alias("question_id"), "title", "author_id")
                 .dropDuplicates(["question_id"]))
    answered = forum.replies.select("question_id").filter(F.col("question_id").isNotNull()).distinct()
    open_questions = questions.join(answered, "question_id", "left_anti")
    likes = edge_counts(forum.question_likes, "likes")
    follows = edge_counts(forum.question_follows, "follows")
    report = _join_all(open_questions, "question_id", [likes, follows])
    return report.select("question_id", "title", "author_id", *_zero(["likes", "follows"]))
