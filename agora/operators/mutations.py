"""Writes: member saves, imports that resolve keys by text, and edge appends.

Every write is computed as a new DataFrame from the table as it was before
the batch; writing it out is a separate step (``agora.sources.io``). New ids
continue from the table's largest id and are consecutive in the batch's
order, assigned by the partitioned numbering of ``agora.plans.ordering``.
Text keys resolve to the lowest id holding exactly that text (case, white
space and Unicode form all matter); lookup tables are first cut down to the
texts the batch actually names, so a large dimension is never grouped whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.plans.ordering import with_consecutive_ids

# SQL for the same answers, used to test the operators (DuckDB dialect).
USER_INSERT_SQL = """
SELECT seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id,
       name
FROM user_changes WHERE id IS NULL AND name IS NOT NULL"""
USER_UPDATE_SQL = """
WITH s AS (SELECT id, seq, name,
                  row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS pos
           FROM user_changes WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT s.id, s.seq, u.name AS old_name, s.name
FROM s JOIN (SELECT DISTINCT id, name FROM users) u ON u.id = s.id WHERE s.pos = 1"""
USER_SAVE_BATCH_SQL = """
WITH s AS (SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS pos
           FROM user_changes WHERE id IS NOT NULL AND name IS NOT NULL),
     u AS (SELECT DISTINCT id, name FROM users)
SELECT u.id, CASE WHEN s.id IS NOT NULL THEN s.name ELSE u.name END AS name
FROM u LEFT JOIN s ON s.id = u.id AND s.pos = 1
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq), name
FROM user_changes WHERE id IS NULL AND name IS NOT NULL"""
CHANGE_BATCH_CHECK_SQL = """
WITH c AS (
  SELECT c.seq, c.id,
         list_sort(list_filter([
           CASE WHEN c.name IS NULL THEN 'name_null' END,
           CASE WHEN c.id IS NOT NULL AND c.id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
                THEN 'unknown_id' END,
           CASE WHEN c.id IS NOT NULL AND c.seq < max(c.seq) OVER (PARTITION BY c.id)
                THEN 'superseded' END], lambda x: x IS NOT NULL)) AS problems
  FROM user_changes c)
SELECT seq, id, problems FROM c WHERE len(problems) > 0"""
QUESTION_IMPORT_SQL = """
WITH a AS (SELECT * FROM question_drafts WHERE title IS NOT NULL AND body IS NOT NULL),
     n AS (SELECT name, min(id) AS author_id FROM users WHERE name IS NOT NULL GROUP BY name)
SELECT (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY a.seq) AS id,
       a.seq, a.title, a.body, n.author_id
FROM a LEFT JOIN n ON n.name = a.author_name"""
EDGE_IMPORT_SQL = """
SELECT 'question_likes' AS table_name,
       (SELECT coalesce(max(id), 0) FROM question_likes) + row_number() OVER (ORDER BY seq) AS id,
       seq, author_id, question_id
FROM edge_drafts WHERE kind = 'like'
UNION ALL
SELECT 'question_follows',
       (SELECT coalesce(max(id), 0) FROM question_follows) + row_number() OVER (ORDER BY seq),
       seq, author_id, question_id
FROM edge_drafts WHERE kind = 'follow'"""


def _max_id(table: DataFrame) -> int:
    """The table's largest id, 0 when empty: one scalar aggregated on the executors."""
    value = table.agg(F.max("id")).first()[0]
    return 0 if value is None else int(value)


def _lowest_id_by_text(table: DataFrame, text_col: str, wanted: DataFrame, wanted_col: str,
                       out: str) -> DataFrame:
    """(text, lowest id) for the texts the batch names, matched exactly."""
    names = wanted.select(F.col(wanted_col).alias(text_col)).filter(
        F.col(text_col).isNotNull()).distinct()
    return (table.select("id", text_col).join(names, text_col, "left_semi")
            .groupBy(text_col).agg(F.min("id").alias(out))
            .withColumnRenamed(text_col, wanted_col))


@dataclass(frozen=True)
class WriteResult:
    """Rows to write, the drafts or saves rejected, and ids given to new rows."""

    rows: DataFrame
    rejected: DataFrame
    inserted: DataFrame | None = None


def user_insert(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Saves without an id become new members: (seq, new id, name).

    A save with a NULL name is rejected and takes no id.
    """
    new = changes.filter(F.col("id").isNull() & F.col("name").isNotNull()).select("seq", "name")
    return with_consecutive_ids(new, ["seq"], _max_id(users)).select("seq", "id", "name")


def user_update(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Renames of existing members: the highest-seq save per id wins.

    Unknown ids (0 included, when absent) produce no row.
    """
    last = (changes.filter(F.col("id").isNotNull() & F.col("name").isNotNull())
            .groupBy("id").agg(F.max(F.struct("seq", "name")).alias("last"))
            .select("id", F.col("last.seq").alias("seq"), F.col("last.name").alias("name")))
    stored = users.select("id", F.col("name").alias("old_name")).dropDuplicates(["id"])
    return last.join(stored, "id").select("id", "seq", "old_name", "name")


def saved_users(users: DataFrame, updated: DataFrame, inserted: DataFrame) -> DataFrame:
    """The members after a batch, from what ``user_update`` and ``user_insert`` return."""
    renames = updated.select("id", F.col("name").alias("new_name"), F.lit(True).alias("matched"))
    kept = (users.select("id", "name").dropDuplicates(["id"]).join(renames, "id", "left")
            .select("id", F.when(F.col("matched"), F.col("new_name"))
                    .otherwise(F.col("name")).alias("name")))
    return kept.unionByName(inserted.select("id", "name"))


def user_save_batch(users: DataFrame, changes: DataFrame) -> WriteResult:
    """Apply a batch of member saves: renames, inserts and rejected saves.

    Updates see the table as it was before the batch. Members the batch does
    not touch keep their stored row, NULL names included; copies collapse.
    """
    inserted = user_insert(users, changes)
    table = saved_users(users, user_update(users, changes), inserted)
    rejected = changes.filter(F.col("name").isNull()).select("seq", "id")
    return WriteResult(rows=table, rejected=rejected, inserted=inserted)


def change_batch_check(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Problems of each save before applying it, sorted: name_null, superseded, unknown_id."""
    known = users.select("id").filter(F.col("id").isNotNull()).distinct().withColumn(
        "known", F.lit(True))
    latest = (changes.filter(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max("seq").alias("latest_seq")))
    tagged = changes.join(known, "id", "left").join(latest, "id", "left")
    problems = F.array_sort(F.filter(F.array(
        F.when(F.col("name").isNull(), F.lit("name_null")),
        F.when(F.col("id").isNotNull() & F.col("known").isNull(), F.lit("unknown_id")),
        F.when(F.col("id").isNotNull() & (F.col("seq") < F.col("latest_seq")),
               F.lit("superseded"))), lambda p: p.isNotNull()))
    return (tagged.select("seq", "id", problems.alias("problems"))
            .filter(F.size("problems") > 0))


def question_import(questions: DataFrame, users: DataFrame, drafts: DataFrame) -> WriteResult:
    """Question drafts with authors resolved by exact display name and new ids.

    Drafts with a NULL title or body are rejected; an unknown or NULL author
    name leaves ``author_id`` NULL. Ids are consecutive in ascending seq.
    """
    ok = F.col("title").isNotNull() & F.col("body").isNotNull()
    authors = _lowest_id_by_text(users, "name", drafts.filter(ok), "author_name", "author_id")
    accepted = drafts.filter(ok).join(authors, "author_name", "left")
    rows = with_consecutive_ids(accepted, ["seq"], _max_id(questions)).select(
        "id", "seq", "title", "body", "author_id")
    return WriteResult(rows=rows, rejected=drafts.filter(~ok).select("seq"))


def reply_import(replies: DataFrame, questions: DataFrame, users: DataFrame,
                 drafts: DataFrame) -> WriteResult:
    """Reply drafts imported round by round, in ascending ``batch``.

    Question, author and parent resolve to the lowest id with exactly that
    title, name or body; a parent may be an existing reply or one accepted in
    an earlier round, never one of the same round, and no match leaves the
    reply at top level. A draft without body, question or author is rejected.

    Rounds need no driver loop: new ids grow with (batch, seq) and exceed every
    stored id, so the lowest-id candidate for a body is also the earliest.
    If it comes from an earlier round (or the stored table) it is the parent;
    otherwise no earlier candidate exists.
    """
    drafts = drafts.select("seq", "batch", "body", "question_title", "author_name", "parent_body")
    titled = _lowest_id_by_text(questions, "title", drafts, "question_title", "question_id")
    named = _lowest_id_by_text(users, "name", drafts, "author_name", "author_id")
    resolved = drafts.join(titled, "question_title", "left").join(named, "author_name", "left")
    ok = (F.col("body").isNotNull() & F.col("question_id").isNotNull()
          & F.col("author_id").isNotNull())
    numbered = with_consecutive_ids(resolved.filter(ok), ["batch", "seq"], _max_id(replies))

    wanted = drafts.select(F.col("parent_body").alias("body")).filter(
        F.col("body").isNotNull()).distinct()
    stored = (replies.select("body", "id").join(wanted, "body", "left_semi")
              .select("body", F.col("id").alias("cand_id"), F.lit(None).cast("int").alias("cand_batch")))
    fresh = (numbered.select("body", F.col("id").alias("cand_id"), F.col("batch").alias("cand_batch"))
             .join(wanted, "body", "left_semi"))
    first = (stored.unionByName(fresh).groupBy("body")
             .agg(F.min(F.struct("cand_id", "cand_batch")).alias("first"))
             .select(F.col("body").alias("parent_body"), "first"))
    linked = numbered.join(first, "parent_body", "left").withColumn(
        "parent_id", F.when(F.col("first.cand_batch").isNull()
                            | (F.col("first.cand_batch") < F.col("batch")),
                            F.col("first.cand_id")))
    rows = linked.select("id", "seq", "batch", "body", "question_id", "author_id", "parent_id")
    return WriteResult(rows=rows, rejected=resolved.filter(~ok).select("seq", "batch"))


EDGE_TARGETS = (("like", "question_likes"), ("follow", "question_follows"))


def edge_import(follows: DataFrame, likes: DataFrame, drafts: DataFrame) -> WriteResult:
    """Follow and like drafts appended by column name with per-table consecutive ids.

    ``kind`` must be exactly 'like' or 'follow'; anything else is rejected.
    Member and question ids are kept as given, NULLs and orphans included.
    """
    targets = {"question_likes": likes, "question_follows": follows}
    frames = []
    for kind, table in EDGE_TARGETS:
        picked = drafts.filter(F.col("kind") == F.lit(kind)).select("seq", "author_id",
                                                                     "question_id")
        numbered = with_consecutive_ids(picked, ["seq"], _max_id(targets[table]))
        frames.append(numbered.select(F.lit(table).alias("table_name"), "id", "seq",
                                      "author_id", "question_id"))
    known = F.coalesce(F.col("kind").isin([k for k, _ in EDGE_TARGETS]), F.lit(False))
    return WriteResult(rows=frames[0].unionByName(frames[1]),
                       rejected=drafts.filter(~known).select("seq", "kind"))
