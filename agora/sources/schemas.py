"""Declared schemas, required columns and foreign keys of the forum tables.

Parquet files carry their own schema, but Spark reads every column as
nullable and would silently fill a missing column with NULLs. The schemas
here are binding: readers check files against them and writers produce
exactly these columns, in this order, with these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The five forum tables, in declared column order.
USERS = _struct(("id", _L), ("name", _S))
QUESTIONS = _struct(("id", _L), ("title", _S), ("body", _S), ("author_id", _L))
REPLIES = _struct(("id", _L), ("body", _S), ("question_id", _L), ("author_id", _L),
                  ("parent_id", _L))
QUESTION_FOLLOWS = _struct(("id", _L), ("author_id", _L), ("question_id", _L))
QUESTION_LIKES = _struct(("id", _L), ("author_id", _L), ("question_id", _L))

FORUM_SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "questions": QUESTIONS,
    "replies": REPLIES,
    "question_follows": QUESTION_FOLLOWS,
    "question_likes": QUESTION_LIKES,
}
FORUM_TABLES = tuple(FORUM_SCHEMAS)

# Likes given while browsing by topic.
TOPIC_LIKES = QUESTION_LIKES

# Review form submissions; review_id is arrival order.
REVIEWS = _struct(("review_id", _L), ("submitted_at", T.TimestampNTZType()), ("name", _S),
                  ("rating", _I), ("expertise", _S), ("review", _S))

# Write batches: member saves and import drafts.
USER_CHANGES = _struct(("seq", _L), ("id", _L), ("name", _S))
QUESTION_DRAFTS = _struct(("seq", _L), ("title", _S), ("body", _S), ("author_name", _S))
REPLY_DRAFTS = _struct(("seq", _L), ("batch", _I), ("body", _S), ("question_title", _S),
                       ("author_name", _S), ("parent_body", _S))
EDGE_DRAFTS = _struct(("seq", _L), ("kind", _S), ("question_id", _L), ("author_id", _L))

ALL_SCHEMAS: dict[str, T.StructType] = {
    **FORUM_SCHEMAS,
    "topic_likes": TOPIC_LIKES,
    "reviews": REVIEWS,
    "user_changes": USER_CHANGES,
    "question_drafts": QUESTION_DRAFTS,
    "reply_drafts": REPLY_DRAFTS,
    "edge_drafts": EDGE_DRAFTS,
}

# Columns that must never be NULL (NOT NULL in the declared tables).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("id", "name"),
    "questions": ("id", "title", "body"),
    "replies": ("id", "body", "question_id", "author_id"),
    "question_follows": ("id",),
    "question_likes": ("id",),
}

# Foreign keys as (child table, key column, parent table); parents are keyed by id.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("questions", "author_id", "users"),
    ("question_follows", "author_id", "users"),
    ("question_follows", "question_id", "questions"),
    ("replies", "question_id", "questions"),
    ("replies", "parent_id", "replies"),
    ("replies", "author_id", "users"),
    ("question_likes", "author_id", "users"),
    ("question_likes", "question_id", "questions"),
)

# The review form's expertise choices, as option values, in page order.
EXPERTISE_CHOICES = ("Sometimes Cook", "Cook Everyday", "Cooking is a Hobby", "Professional Chef")
# The placeholder option: its value, and its label as the page spells it.
EXPERTISE_PLACEHOLDER_VALUE = "Select Cooking Expertise"
EXPERTISE_PLACEHOLDER_LABEL = "Select Cooking Experise"
