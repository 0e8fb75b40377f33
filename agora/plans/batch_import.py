"""The forum's whole import as one chain of writes.

Saves, question drafts, reply drafts and edge drafts are applied in this order.
Each step reads the tables that the steps before it wrote, so a draft can name a
member or question of the same run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.operators import mutations
from agora.sources.forum import Forum, read_table
from agora.sources.io import typed, write_table
from agora.sources.steps import StepTables

KEYS = ("author_id", "question_id", "parent_id")


def _outcomes(rows: DataFrame, source: str, outcome: str, table: str | None = None) -> DataFrame:
    """One row per draft in ``rows``; ids and keys only if it reached ``table``."""
    columns = ("id", *KEYS) if table else ()
    return rows.select(
        F.lit(source).alias("source"), "seq", F.lit(outcome).alias("outcome"),
        F.lit(table).cast("string").alias("table_name"),
        *[(F.col(c) if c in columns and c in rows.columns else F.lit(None)).cast("long").alias(c) for c in ("id", *KEYS)])


def save_outcomes(changes: DataFrame, inserted: DataFrame, updated: DataFrame) -> list[DataFrame]:
    """What became of each member save: inserted, updated, ignored or rejected."""
    named = changes.filter("id IS NOT NULL AND name IS NOT NULL")
    return [_outcomes(inserted, "user_changes", "inserted", "users"),
            _outcomes(updated, "user_changes", "updated", "users"),
            _outcomes(named.join(updated, "seq", "left_anti"), "user_changes", "ignored"),
            _outcomes(changes.filter("name IS NULL"), "user_changes", "rejected")]


def import_batches(spark: SparkSession, forum: Forum, changes: DataFrame, question_drafts: DataFrame,
                   reply_drafts: DataFrame, edge_drafts: DataFrame, target_dir: str) -> DataFrame:
    """Apply all batches and write the five tables to ``target_dir``; returns each draft's outcome.

    The frames of ``forum`` are only read. Columns: ``source`` and ``seq`` name the
    draft; ``outcome``; ``table_name`` and ``id`` of the row inserted or updated; and
    the keys of an inserted row.
    """
    store = StepTables(spark, "batch-import")

    def written(name: str, rows: DataFrame) -> DataFrame:
        write_table(rows, target_dir, name)
        return read_table(spark, target_dir, name)

    inserted = store.keep(mutations.user_insert(forum.users, changes))
    updated = store.keep(mutations.user_update(forum.users, changes))
    users = written("users", mutations.saved_users(forum.users, updated, inserted))

    asked = mutations.question_import(forum.questions, users, question_drafts)
    new_questions = store.keep(asked.rows)
    questions = written("questions", forum.questions.unionByName(typed(new_questions, "questions")))

    answered = mutations.reply_import(forum.replies, questions, users, reply_drafts)
    new_replies = store.keep(answered.rows)
    written("replies", forum.replies.unionByName(typed(new_replies, "replies")))

    linked = mutations.edge_import(forum.question_follows, forum.question_likes, edge_drafts)
    new_edges = store.keep(linked.rows)
    edges = []
    for name in ("question_follows", "question_likes"):
        rows = new_edges.filter(F.col("table_name") == name)
        written(name, forum.table(name).unionByName(typed(rows, name)))
        edges.append(_outcomes(rows, "edge_drafts", "inserted", name))

    return reduce(DataFrame.unionByName, [
        *save_outcomes(changes, inserted, updated),
        _outcomes(new_questions, "question_drafts", "inserted", "questions"),
        _outcomes(asked.rejected, "question_drafts", "rejected"),
        _outcomes(new_replies, "reply_drafts", "inserted", "replies"),
        _outcomes(store.keep(answered.rejected), "reply_drafts", "rejected"),
        *edges, _outcomes(linked.rejected, "edge_drafts", "rejected")])
