"""Relationship joins: edge tables, to-many and to-one navigation.

Keyed forms (``followers_for_question``) filter the edge table first, so the
pushed-down predicate leaves a small side that adaptive execution broadcasts.
Frame forms (``question_followers``) answer for a whole frame of receivers in
one job: edges are collapsed to one row per edge id, restricted to the
receivers with a semi join, then joined to the target entity. Only key columns
and the target's own columns travel through shuffles, and the entity side is
collapsed to one row per id before the join, so copies never multiply rows.
A hot question's edges land in one join partition; adaptive skew handling
splits that partition (see ``agora.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import check_key, key_equals, once, receiver_ids
from agora.operators.lookups import project_entity
from agora.sources.forum import Forum

# SQL for the same answers, used to test the operators (DuckDB dialect).
FOLLOWERS_FOR_QUESTION_SQL = """
SELECT DISTINCT f.id AS follow_id, u.id, u.name
FROM (SELECT DISTINCT * FROM question_follows) f JOIN (SELECT DISTINCT * FROM users) u
  ON f.author_id = u.id
WHERE f.question_id = {question_id}"""
FOLLOWED_QUESTIONS_FOR_USER_SQL = """
SELECT DISTINCT f.id AS follow_id, q.id, q.title, q.body, q.author_id
FROM (SELECT DISTINCT * FROM question_follows) f JOIN (SELECT DISTINCT * FROM questions) q
  ON f.question_id = q.id
WHERE f.author_id = {author_id}"""
LIKERS_FOR_QUESTION_SQL = """
SELECT DISTINCT l.id AS like_id, u.id, u.name
FROM (SELECT DISTINCT * FROM question_likes) l JOIN (SELECT DISTINCT * FROM users) u
  ON l.author_id = u.id
WHERE l.question_id = {question_id}"""
LIKED_QUESTIONS_FOR_USER_SQL = """
SELECT DISTINCT l.id AS like_id, q.id, q.title, q.body, q.author_id
FROM (SELECT DISTINCT * FROM question_likes) l JOIN (SELECT DISTINCT * FROM questions) q
  ON l.question_id = q.id
WHERE l.author_id = {author_id}"""
QUESTION_FOLLOWERS_SQL = """
SELECT DISTINCT f.question_id, f.id AS follow_id, u.id, u.name
FROM (SELECT DISTINCT * FROM question_follows) f
JOIN (SELECT DISTINCT * FROM users) u ON f.author_id = u.id
WHERE f.question_id IN (SELECT id FROM questions)"""
USER_FOLLOWED_QUESTIONS_SQL = """
SELECT DISTINCT f.author_id AS user_id, f.id AS follow_id, q.id, q.title, q.body, q.author_id
FROM (SELECT DISTINCT * FROM question_follows) f
JOIN (SELECT DISTINCT * FROM questions) q ON f.question_id = q.id
WHERE f.author_id IN (SELECT id FROM users)"""
QUESTION_LIKERS_SQL = """
SELECT DISTINCT l.question_id, l.id AS like_id, u.id, u.name
FROM (SELECT DISTINCT * FROM question_likes) l
JOIN (SELECT DISTINCT * FROM users) u ON l.author_id = u.id
WHERE l.question_id IN (SELECT id FROM questions)"""
USER_LIKED_QUESTIONS_SQL = """
SELECT DISTINCT l.author_id AS user_id, l.id AS like_id, q.id, q.title, q.body, q.author_id
FROM (SELECT DISTINCT * FROM question_likes) l
JOIN (SELECT DISTINCT * FROM questions) q ON l.question_id = q.id
WHERE l.author_id IN (SELECT id FROM users)"""
USER_AUTHORED_QUESTIONS_SQL = """
SELECT DISTINCT * FROM questions WHERE author_id IN (SELECT id FROM users)"""
USER_AUTHORED_REPLIES_SQL = """
SELECT DISTINCT * FROM replies WHERE author_id IN (SELECT id FROM users)"""
QUESTION_REPLIES_SQL = """
SELECT DISTINCT * FROM replies WHERE question_id IN (SELECT id FROM questions)"""
REPLY_CHILDREN_SQL = """
SELECT DISTINCT * FROM replies WHERE parent_id IN (SELECT id FROM replies)"""
QUESTION_AUTHOR_SQL = """
SELECT q.id AS question_id, q.author_id AS id, u.name
FROM (SELECT DISTINCT id, author_id FROM questions) q
LEFT JOIN (SELECT DISTINCT id, name FROM users) u ON q.author_id = u.id"""
REPLY_AUTHOR_SQL = """
SELECT r.id AS reply_id, r.author_id AS id, u.name
FROM (SELECT DISTINCT id, author_id FROM replies) r
LEFT JOIN (SELECT DISTINCT id, name FROM users) u ON r.author_id = u.id"""
REPLY_QUESTION_SQL = """
SELECT r.id AS reply_id, r.question_id AS id, q.title, q.body, q.author_id
FROM (SELECT DISTINCT id, question_id FROM replies) r
LEFT JOIN (SELECT DISTINCT * FROM questions) q ON r.question_id = q.id"""
REPLY_PARENT_SQL = """
SELECT r.id AS reply_id, r.parent_id AS id, p.body, p.question_id, p.author_id, p.parent_id
FROM (SELECT DISTINCT id, parent_id FROM replies) r
LEFT JOIN (SELECT DISTINCT * FROM replies) p ON r.parent_id = p.id"""


def _edge_ends(edges: DataFrame, edge_id: str, key: str, alias: str, other: str,
               other_alias: str) -> DataFrame:
    """One row per edge id with the edge id, its key end and its other end."""
    return (once(edges.select("id", key, other))
            .select(F.col("id").alias(edge_id), F.col(key).alias(alias),
                    F.col(other).alias(other_alias)))


def _members(forum: Forum) -> DataFrame:
    return once(project_entity(forum.users, "users"))


def _questions(forum: Forum) -> DataFrame:
    return once(project_entity(forum.questions, "questions"))


def _edge_members_for_question(edges: DataFrame, forum: Forum, question_id, edge_id: str):
    question_id = check_key(question_id, "question_id")
    picked = once(edges.filter(key_equals("question_id", question_id)).select("id", "author_id"))
    return (picked.select(F.col("id").alias(edge_id), F.col("author_id").alias("id"))
            .join(project_entity(forum.users, "users"), "id").dropDuplicates([edge_id])
            .select(edge_id, "id", "name"))


def _edge_questions_for_member(edges: DataFrame, forum: Forum, author_id, edge_id: str):
    author_id = check_key(author_id, "author_id")
    picked = once(edges.filter(key_equals("author_id", author_id)).select("id", "question_id"))
    return (picked.select(F.col("id").alias(edge_id), F.col("question_id").alias("id"))
            .join(project_entity(forum.questions, "questions"), "id").dropDuplicates([edge_id])
            .select(edge_id, "id", "title", "body", "author_id"))


def followers_for_question(forum: Forum, question_id) -> DataFrame:
    """Members following one question: one row per follow edge by an existing member."""
    return _edge_members_for_question(forum.question_follows, forum, question_id, "follow_id")


def followed_questions_for_user(forum: Forum, author_id) -> DataFrame:
    """Questions one member follows; ``author_id`` in the result is the question's writer."""
    return _edge_questions_for_member(forum.question_follows, forum, author_id, "follow_id")


def likers_for_question(forum: Forum, question_id) -> DataFrame:
    """Members who like one question; likes by NULL or missing members give no row."""
    return _edge_members_for_question(forum.question_likes, forum, question_id, "like_id")


def liked_questions_for_user(forum: Forum, author_id) -> DataFrame:
    """Questions one member likes, self-likes included."""
    return _edge_questions_for_member(forum.question_likes, forum, author_id, "like_id")


def _question_members(edges: DataFrame, forum: Forum, questions: DataFrame | None,
                      edge_id: str) -> DataFrame:
    receivers = forum.questions if questions is None else questions
    ends = _edge_ends(edges, edge_id, "question_id", "question_id", "author_id", "id")
    return (ends.join(receiver_ids(receivers, "question_id"), "question_id", "left_semi")
            .join(_members(forum), "id")
            .select("question_id", edge_id, "id", "name"))


def _member_questions(edges: DataFrame, forum: Forum, users: DataFrame | None,
                      edge_id: str) -> DataFrame:
    receivers = forum.users if users is None else users
    ends = _edge_ends(edges, edge_id, "author_id", "user_id", "question_id", "id")
    return (ends.join(receiver_ids(receivers, "user_id"), "user_id", "left_semi")
            .join(_questions(forum), "id")
            .select("user_id", edge_id, "id", "title", "body", "author_id"))


def question_followers(forum: Forum, questions: DataFrame | None = None) -> DataFrame:
    """Followers of every receiver question: ``question_id`` plus the follower."""
    return _question_members(forum.question_follows, forum, questions, "follow_id")


def user_followed_questions(forum: Forum, users: DataFrame | None = None) -> DataFrame:
    """Followed questions of every receiver member: ``user_id`` plus the question."""
    return _member_questions(forum.question_follows, forum, users, "follow_id")


def question_likers(forum: Forum, questions: DataFrame | None = None) -> DataFrame:
    """Likers of every receiver question: ``question_id`` plus the liker."""
    return _question_members(forum.question_likes, forum, questions, "like_id")


def user_liked_questions(forum: Forum, users: DataFrame | None = None) -> DataFrame:
    """Liked questions of every receiver member: ``user_id`` plus the question."""
    return _member_questions(forum.question_likes, forum, users, "like_id")


def _to_many(rows: DataFrame, entity: str, key: str, receivers: DataFrame) -> DataFrame:
    shaped = once(project_entity(rows, entity))
    return shaped.join(receiver_ids(receivers, key), key, "left_semi").select(shaped.columns)


def user_authored_questions(forum: Forum, users: DataFrame | None = None) -> DataFrame:
    """Questions written by the receiver members."""
    return _to_many(forum.questions, "questions", "author_id",
                    forum.users if users is None else users)


def user_authored_replies(forum: Forum, users: DataFrame | None = None) -> DataFrame:
    """Replies written by the receiver members, at any depth."""
    return _to_many(forum.replies, "replies", "author_id",
                    forum.users if users is None else users)


def question_replies(forum: Forum, questions: DataFrame | None = None) -> DataFrame:
    """All replies, nested ones included, to the receiver questions."""
    return _to_many(forum.replies, "replies", "question_id",
                    forum.questions if questions is None else questions)


def reply_children(forum: Forum, replies: DataFrame | None = None) -> DataFrame:
    """Direct children of the receiver replies; grandchildren are not included."""
    return _to_many(forum.replies, "replies", "parent_id",
                    forum.replies if replies is None else replies)


def _to_one(receivers: DataFrame, receiver_key: str, fk: str, target: DataFrame,
            target_cols: list[str]) -> DataFrame:
    """Each receiver once with its foreign key and the target's columns (NULL if none)."""
    left = once(receivers.select("id", fk)).select(F.col("id").alias(receiver_key),
                                                   F.col(fk).alias("id"))
    right = once(target.select("id", *target_cols))
    return left.join(right, "id", "left").select(receiver_key, "id", *target_cols)


def question_author(forum: Forum, questions: DataFrame | None = None) -> DataFrame:
    """Each question's author; anonymous and orphan authors keep their row."""
    receivers = forum.questions if questions is None else questions
    return _to_one(receivers, "question_id", "author_id", forum.users, ["name"])


def reply_author(forum: Forum, replies: DataFrame | None = None) -> DataFrame:
    receivers = forum.replies if replies is None else replies
    return _to_one(receivers, "reply_id", "author_id", forum.users, ["name"])


def reply_question(forum: Forum, replies: DataFrame | None = None) -> DataFrame:
    receivers = forum.replies if replies is None else replies
    return _to_one(receivers, "reply_id", "question_id", forum.questions,
                   ["title", "body", "author_id"])


def reply_parent(forum: Forum, replies: DataFrame | None = None) -> DataFrame:
    """Each reply's parent by self-join; NULL columns at top level or for orphans."""
    receivers = forum.replies if replies is None else replies
    return _to_one(receivers, "reply_id", "parent_id", forum.replies,
                   ["body", "question_id", "author_id", "parent_id"])
