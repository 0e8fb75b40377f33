"""Constraint checks as table jobs that report violations and remove nothing.

Parquet enforces neither primary keys nor NOT NULL, and the forum's foreign
keys were never enforced, so each declared constraint becomes a job that lists
its violations. Every check scans each table once:

* primary keys: one aggregation of ids per table;
* NOT NULL: one pass that tags each row with its NULL required columns;
* foreign keys: all keys of a child table are checked together. Their distinct
  values (pre-aggregated on the map side, so a hot key is one row per task) are
  anti-joined with the parents' ids; only the few missing values are joined back
  to the child rows, a join that adaptive execution broadcasts or splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.keys import once
from agora.functions.text import fold_name
from agora.sources.forum import Forum
from agora.sources.schemas import FOREIGN_KEYS, FORUM_TABLES, REQUIRED_COLUMNS

# SQL for the same answers, used to test the operators (DuckDB dialect).
_FORUM_UNION = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id FROM {t}" for t in FORUM_TABLES)
CHECK_PRIMARY_KEYS_SQL = f"""
SELECT table_name, id, count(*) AS rows FROM ({_FORUM_UNION}) t
GROUP BY table_name, id HAVING count(*) > 1 OR id IS NULL"""
CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NULL GROUP BY id"
    for t in FORUM_TABLES for c in REQUIRED_COLUMNS[t])
CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, id, {c} AS missing_value "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for t, c, p in FOREIGN_KEYS)
ORPHAN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(DISTINCT id) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"(SELECT id FROM {p} WHERE id IS NOT NULL)) AS rows, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"(SELECT id FROM {p} WHERE id IS NOT NULL)) AS missing_parents, "
    f"count(DISTINCT id) FILTER (WHERE {c} IS NULL) AS null_keys FROM {t}"
    for t, c, p in FOREIGN_KEYS)
REPEATED_EDGE_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, author_id, question_id, count(DISTINCT id) AS edges, "
    f"min(id) AS first_id FROM {t} WHERE author_id IS NOT NULL AND question_id IS NOT NULL "
    f"GROUP BY author_id, question_id HAVING count(DISTINCT id) > 1"
    for t in ("question_follows", "question_likes"))
FORUM_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE "
    + " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS[t]) + ") AS null_violations, "
    f"(SELECT count(*) FROM (SELECT id FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids"
    for t in FORUM_TABLES)
FORUM_REPLACE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in FORUM_TABLES)
INTEGRITY_REPORT_SQL = f"""
WITH n AS (SELECT table_name, id, count(*) AS occurrences FROM ({_FORUM_UNION}) GROUP BY table_name, id),
     v AS (SELECT table_name, 'primary_key' AS rule, 'id' AS column_name, id, NULL::BIGINT AS bad_value
           FROM n WHERE id IS NOT NULL AND occurrences > 1
           UNION ALL SELECT table_name, 'not_null', column_name, id, NULL FROM ({CHECK_NOT_NULL_SQL})
           UNION ALL SELECT table_name, 'foreign_key', column_name, id, missing_value FROM ({CHECK_FOREIGN_KEYS_SQL}))
SELECT v.table_name, rule, column_name, v.id AS row_id, bad_value, occurrences
FROM v JOIN n ON n.table_name = v.table_name AND n.id IS NOT DISTINCT FROM v.id"""
USER_NAME_VARIANTS_SQL = """
WITH f AS (SELECT DISTINCT id, name, lower(trim(nfc_normalize(name), chr(32) || chr(9) || chr(10) || chr(13) || chr(160)))
                  AS folded_name FROM users WHERE name IS NOT NULL)
SELECT folded_name, list_sort(list(DISTINCT name)) AS variants, count(DISTINCT id) AS members, min(id) AS first_id
FROM f GROUP BY folded_name HAVING count(DISTINCT name) > 1"""
REPEATED_USER_NAMES_SQL = """
SELECT name, count(DISTINCT id) AS members, min(id) AS resolved_id FROM users
WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) > 1"""
REPEATED_QUESTION_TITLES_SQL = """
SELECT title, count(DISTINCT id) AS questions, min(id) AS resolved_id FROM questions
WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT id) > 1"""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _id_counts(df: DataFrame) -> DataFrame:
    """Stored rows per id value, NULL id included as its own group."""
    return df.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))


def check_primary_keys(forum: Forum) -> DataFrame:
    """Ids held by two or more stored rows, and NULL ids, per table."""
    return _union([
        _id_counts(forum.table(t)).filter((F.col("rows") > 1) | F.col("id").isNull())
        .select(F.lit(t).alias("table_name"), "id", F.col("rows").cast("long"))
        for t in FORUM_TABLES])


def _null_cells(df: DataFrame, table: str) -> DataFrame:
    """(column_name, id) for every required column that is NULL, one pass per table."""
    tags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS[table]])
    return (df.select("id", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("column_name"))
            .select(F.lit(table).alias("table_name"), "column_name", "id"))


def check_not_null(forum: Forum) -> DataFrame:
    """Rows lacking a required value: one row per table, column and row id.

    ``rows`` counts the stored rows with that id. Empty strings are values.
    """
    frames = []
    for t in FORUM_TABLES:
        cells = _null_cells(forum.table(t), t).groupBy("table_name", "column_name", "id").agg(
            F.count(F.lit(1)).alias("rows"))
        frames.append(cells.select("table_name", "column_name", "id",
                                   F.col("rows").cast("long")))
    return _union(frames)


def _key_rows(child: DataFrame, columns: list[str]) -> DataFrame:
    """(id, column_name, value) for every non-NULL foreign key value, copies collapsed."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return (once(child.select("id", *columns)).select("id", F.explode(cells).alias("key"))
            .select("id", "key.*").filter(F.col("value").isNotNull()))


def foreign_key_violations(forum: Forum) -> DataFrame:
    """(table_name, column_name, id, missing_value) for every orphan key, once each.

    Copies are dropped before the join with the missing values, so nothing after
    it needs the rows of one missing parent in one task.
    """
    frames = []
    for t in dict.fromkeys(child for child, _, _ in FOREIGN_KEYS):
        keys = {c: p for child, c, p in FOREIGN_KEYS if child == t}
        rows = _key_rows(forum.table(t), list(keys))
        parents = _union([forum.table(p).select(F.lit(c).alias("column_name"), F.col("id").alias("value"))
                          for c, p in keys.items()])
        missing = rows.select("column_name", "value").distinct().join(parents, ["column_name", "value"], "left_anti")
        frames.append(rows.join(missing, ["column_name", "value"], "left_semi").select(
            F.lit(t).alias("table_name"), "column_name", "id", F.col("value").alias("missing_value")))
    return _union(frames)


def check_foreign_keys(forum: Forum) -> DataFrame:
    """Rows whose non-NULL foreign key names no existing parent row."""
    return foreign_key_violations(forum)


def orphan_summary(forum: Forum) -> DataFrame:
    """Per foreign key: rows with a missing parent, distinct missing parents, NULL keys.

    All eight keys always appear, with zeros when clean.
    """
    orphans = foreign_key_violations(forum).groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("missing_value").alias("missing_parents"))
    nulls = []
    for t in dict.fromkeys(child for child, _, _ in FOREIGN_KEYS):
        columns = [c for child, c, _ in FOREIGN_KEYS if child == t]
        counts = once(forum.table(t).select("id", *columns)).agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c)
                                                                  for c in columns])
        nulls.append(counts.select(F.lit(t).alias("table_name"), F.explode(
            F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))])).alias("column_name", "null_keys")))
    return _union(nulls).join(orphans, ["table_name", "column_name"], "left").na.fill(0).select(
        "table_name", "column_name", "rows", "missing_parents", "null_keys")


def forum_integrity_report(forum: Forum) -> DataFrame:
    """Every primary-key, NOT NULL and foreign-key violation in one report.

    ``occurrences`` is the number of stored rows in the table with that row id.
    """
    frames = []
    fk = foreign_key_violations(forum)
    for t in FORUM_TABLES:
        counts = _id_counts(forum.table(t))
        repeated = counts.filter(F.col("id").isNotNull() & (F.col("rows") > 1)).select(
            F.lit(t).alias("table_name"), F.lit("primary_key").alias("rule"),
            F.lit("id").alias("column_name"), F.col("id").alias("row_id"),
            F.lit(None).cast("long").alias("bad_value"), F.col("rows").alias("occurrences"))
        nulls = (_null_cells(forum.table(t), t).distinct()
                 .select(F.lit("not_null").alias("rule"), "column_name",
                         F.col("id").alias("row_id"), F.lit(None).cast("long").alias("bad_value")))
        orphans = fk.filter(F.col("table_name") == t).select(
            F.lit("foreign_key").alias("rule"), "column_name", F.col("id").alias("row_id"),
            F.col("missing_value").alias("bad_value"))
        rowwise = nulls.unionByName(orphans)
        rowwise = rowwise.join(counts, rowwise["row_id"].eqNullSafe(counts["id"]), "left").select(
            "rule", "column_name", "row_id", "bad_value", F.col("rows").alias("occurrences"))
        frames.append(repeated)
        frames.append(rowwise.select(F.lit(t).alias("table_name"), "rule", "column_name",
                                     "row_id", "bad_value", "occurrences"))
    return _union(frames).withColumn("occurrences", F.col("occurrences").cast("long"))


def repeated_edge_pairs(forum: Forum) -> DataFrame:
    """(member, question) pairs held by two or more distinct edge ids, per edge table."""
    frames = []
    for t in ("question_follows", "question_likes"):
        pairs = (forum.table(t).filter(F.col("author_id").isNotNull()
                                       & F.col("question_id").isNotNull())
                 .groupBy("author_id", "question_id")
                 .agg(F.countDistinct("id").alias("edges"), F.min("id").alias("first_id"))
                 .filter(F.col("edges") > 1))
        frames.append(pairs.select(F.lit(t).alias("table_name"), "author_id", "question_id",
                                   F.col("edges").cast("long"), "first_id"))
    return _union(frames)


def repeated_user_names(forum: Forum) -> DataFrame:
    """Exact names held by several members, with the lowest id a name lookup picks."""
    return (forum.users.filter(F.col("name").isNotNull()).groupBy("name")
            .agg(F.countDistinct("id").alias("members"), F.min("id").alias("resolved_id"))
            .filter(F.col("members") > 1))


def repeated_question_titles(forum: Forum) -> DataFrame:
    """Exact titles shared by several questions, with the lowest id a title lookup picks."""
    return (forum.questions.filter(F.col("title").isNotNull()).groupBy("title")
            .agg(F.countDistinct("id").alias("questions"), F.min("id").alias("resolved_id"))
            .filter(F.col("questions") > 1))


def user_name_variants(forum: Forum) -> DataFrame:
    """Names that differ only by case, surrounding white space or Unicode form.

    The folded form is NFC, trimmed, lower case. One row per folded form shared
    by two or more distinct stored names. Folding runs once per distinct name,
    not once per member row.
    """
    names = forum.users.filter(F.col("name").isNotNull()).select("id", "name")
    folded = names.select("name").distinct().withColumn("folded_name", fold_name(F.col("name")))
    return (names.join(folded, "name")
            .groupBy("folded_name")
            .agg(F.array_sort(F.collect_set("name")).alias("variants"),
                 F.countDistinct("id").alias("members"), F.min("id").alias("first_id"))
            .filter(F.size("variants") > 1)
            .select("folded_name", "variants", F.col("members").cast("long"), "first_id"))


def table_load_stats(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows, distinct rows with a NULL required value, repeated ids.

    Three aggregations of shrinking size over one scan: exact rows with their
    multiplicity, then per id, then one summary row.
    """
    required = REQUIRED_COLUMNS[table]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    exact = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = exact.groupBy("id").agg(F.sum("copies").alias("stored"),
                                     F.count(F.lit(1)).alias("distinct_rows"),
                                     F.count(F.when(any_null, 1)).alias("null_violations"))
    return per_id.agg(
        F.sum("stored").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("null_violations").alias("null_violations"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("stored") > 1), 1)).alias("repeated_ids"),
    ).select(F.lit(table).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c) for c in
               ("rows", "distinct_rows", "null_violations", "repeated_ids")])
