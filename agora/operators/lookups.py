"""Whole-table scans, key lookups and entity projection.

Every lookup is a filter that Catalyst pushes into the Parquet scan; copies
are collapsed after the filter, so only matching rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import check_key, check_text, key_equals, once
from agora.sources.forum import Forum
from agora.sources.schemas import FORUM_SCHEMAS

# SQL for the same answers, used to test the operators (DuckDB dialect).
USERS_ALL_SQL = "SELECT DISTINCT id, name FROM users"
QUESTIONS_ALL_SQL = "SELECT DISTINCT id, title, body, author_id FROM questions"
USER_BY_ID_SQL = "SELECT DISTINCT id, name FROM users WHERE id = {id}"
QUESTION_BY_ID_SQL = "SELECT DISTINCT id, title, body, author_id FROM questions WHERE id = {id}"
REPLY_BY_ID_SQL = ("SELECT DISTINCT id, body, question_id, author_id, parent_id FROM replies "
                   "WHERE id = {id}")
FOLLOW_BY_ID_SQL = "SELECT DISTINCT id, author_id, question_id FROM question_follows WHERE id = {id}"
LIKE_BY_ID_SQL = "SELECT DISTINCT id, author_id, question_id FROM question_likes WHERE id = {id}"
USER_BY_NAME_SQL = ("SELECT id, name FROM users WHERE name = '{name}' "
                    "ORDER BY id LIMIT 1")
QUESTIONS_BY_AUTHOR_SQL = ("SELECT DISTINCT id, title, body, author_id FROM questions "
                           "WHERE author_id = {author_id}")
REPLIES_BY_USER_SQL = ("SELECT DISTINCT id, body, question_id, author_id, parent_id FROM replies "
                       "WHERE author_id = {author_id}")
REPLIES_BY_QUESTION_SQL = ("SELECT DISTINCT id, body, question_id, author_id, parent_id "
                           "FROM replies WHERE question_id = {question_id}")
PROJECT_LIKES_AS_QUESTIONS_SQL = ("SELECT id, CAST(NULL AS VARCHAR) AS title, "
                                  "CAST(NULL AS VARCHAR) AS body, author_id FROM question_likes")


def _columns(entity: str) -> list[str]:
    return FORUM_SCHEMAS[entity].fieldNames()


def project_entity(df: DataFrame, entity: str) -> DataFrame:
    """Shape any frame into one entity's declared columns, in declared order.

    A column of the same (case-exact) name is kept and cast to the declared
    type; a missing one becomes a typed NULL; extra columns are dropped. Rows
    are neither added nor removed.
    """
    # By position, since names that differ only in case are ambiguous to Spark.
    place = {name: f"_{i}" for i, name in reversed(list(enumerate(df.columns)))}
    return df.toDF(*[f"_{i}" for i in range(len(df.columns))]).select([
        (F.col(place[f.name]) if f.name in place else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in FORUM_SCHEMAS[entity].fields
    ])


def users_all(forum: Forum) -> DataFrame:
    """Every member once, NULL names included."""
    return once(project_entity(forum.users, "users"))


def questions_all(forum: Forum) -> DataFrame:
    """Every question once, anonymous and orphan authors included."""
    return once(project_entity(forum.questions, "questions"))


def _by_key(df: DataFrame, entity: str, column: str, value) -> DataFrame:
    return once(project_entity(df, entity).filter(key_equals(column, value)))


def user_by_id(forum: Forum, id) -> DataFrame:
    return _by_key(forum.users, "users", "id", check_key(id))


def question_by_id(forum: Forum, id) -> DataFrame:
    return _by_key(forum.questions, "questions", "id", check_key(id))


def reply_by_id(forum: Forum, id) -> DataFrame:
    return _by_key(forum.replies, "replies", "id", check_key(id))


def follow_by_id(forum: Forum, id) -> DataFrame:
    """The follow edge with this id; ``author_id`` is the follower."""
    return _by_key(forum.question_follows, "question_follows", "id", check_key(id))


def like_by_id(forum: Forum, id) -> DataFrame:
    """The like edge with this id; ``author_id`` is the liker."""
    return _by_key(forum.question_likes, "question_likes", "id", check_key(id))


def user_by_name(forum: Forum, name) -> DataFrame:
    """The member with exactly this name and the lowest id.

    Matching is byte-exact: case, surrounding spaces and Unicode form count.
    """
    name = check_text(name)
    users = project_entity(forum.users, "users")
    if name is None:
        return users.filter(F.lit(False))
    return users.filter(F.col("name") == F.lit(name)).orderBy("id").limit(1)


def questions_by_author(forum: Forum, author_id) -> DataFrame:
    return _by_key(forum.questions, "questions", "author_id", check_key(author_id, "author_id"))


def replies_by_user(forum: Forum, author_id) -> DataFrame:
    return _by_key(forum.replies, "replies", "author_id", check_key(author_id, "author_id"))


def replies_by_question(forum: Forum, question_id) -> DataFrame:
    """A question's replies at every depth, as a flat list."""
    return _by_key(forum.replies, "replies", "question_id", check_key(question_id, "question_id"))
