"""Every name a member has had, with the saves between which it lasted.

The saves of all members are sorted once by member and save over the whole
table. What came just before or after a row is then a running maximum, so a
member with very many saves is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import once
from agora.operators.mutations import user_insert
from agora.plans.ordering import with_prefix_max

# Stands before every save in the order of a member's names.
_STORED = -2 ** 62

# SQL for the same answer, used to test the operator (DuckDB dialect).
USER_NAME_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT id, name FROM users),
     n AS (SELECT seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY seq) AS id, name
           FROM user_changes WHERE id IS NULL AND name IS NOT NULL),
     m AS (SELECT id, NULL::BIGINT AS seq, name FROM u UNION ALL SELECT id, seq, name FROM n),
     e AS (SELECT * FROM m UNION ALL
           SELECT c.id, c.seq, c.name FROM user_changes c JOIN m ON m.id = c.id
           WHERE c.name IS NOT NULL AND (m.seq IS NULL OR m.seq < c.seq)),
     d AS (SELECT *, lag(name) OVER w IS DISTINCT FROM name OR row_number() OVER w = 1 AS new
           FROM e WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST))
SELECT id AS user_id, name, seq AS from_seq, lead(seq) OVER (PARTITION BY id ORDER BY seq NULLS FIRST) AS to_seq
FROM d WHERE new"""


def user_name_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per member and unbroken period under one name.

    Saves take effect in ascending ``seq``. A period runs from ``from_seq`` (NULL if
    it began before all saves) until ``to_seq`` (NULL if it lasts). Saves of
    unknown members, or of ones added only later, do nothing, nor do saves
    without a name or with the current one.
    """
    begun = once(users.select("id", "name")).select("id", F.lit(_STORED).cast("long").alias("seq"), "name")
    begun = begun.unionByName(user_insert(users, changes).select("id", "seq", "name"))
    saves = changes.filter("id IS NOT NULL AND name IS NOT NULL")
    valid = (saves.join(begun.select("id", F.col("seq").alias("since")), "id")
             .filter(F.col("since") < F.col("seq")).select("id", "seq", "name"))
    saved = saves.select("id").distinct()
    calm = begun.join(saved, "id", "left_anti").withColumn("to_seq", F.lit(None).cast("long"))

    names = begun.join(saved, "id", "left_semi").unionByName(valid).withColumn("entry", F.struct("id", "seq", "name"))
    before = with_prefix_max(names, ["id", "seq"], "entry", "before")
    same = (F.col("before.id") == F.col("id")) & F.col("before.name").eqNullSafe(F.col("name"))
    periods = before.filter(~F.coalesce(same, F.lit(False))).select("id", "seq", "name")
    # In descending order the next entry of a member is the nearest before, so its negative is the largest.
    nearest = periods.withColumn("entry", F.struct((-F.col("id")).alias("id"), (-F.col("seq")).alias("seq")))
    after = with_prefix_max(nearest, [F.desc("id"), F.desc("seq")], "entry", "after")
    ended = F.when(F.col("after.id") == -F.col("id"), -F.col("after.seq"))
    return calm.unionByName(after.select("id", "seq", "name", ended.alias("to_seq"))).select(
        F.col("id").alias("user_id"), "name", F.when(F.col("seq") != _STORED, F.col("seq")).alias("from_seq"), "to_seq")


def names_at(history: DataFrame, seq: int) -> DataFrame:
    """(user_id, name) of every member just after the save ``seq``."""
    begun = F.col("from_seq").isNull() | (F.col("from_seq") <= seq)
    return history.filter(begun & (F.col("to_seq").isNull() | (F.col("to_seq") > seq))).select("user_id", "name")
