"""The largest part of the forum that meets every declared constraint.

A row that breaks a constraint takes along all rows that name it, at any
distance. Members, questions and edges settle in one pass each, in the order in
which they name one another. Replies also name replies: each looks at its
nearest ancestors first and then, as these know about theirs, at twice as many
in every round, so a thread of any depth settles in few rounds.

Rows of likes and follows are short, so adaptive execution, which sizes tasks by
compressed bytes, would sort very many of them in one task. Joins of long tables
therefore keep all their partitions, and a task's memory doesn't grow with the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.keys import once
from agora.sources.forum import Forum
from agora.sources.io import write_table
from agora.sources.schemas import FOREIGN_KEYS, FORUM_TABLES, REQUIRED_COLUMNS
from agora.sources.steps import StepTables

ROWS_PER_TASK = 250_000


def _spread(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` in as many partitions by ``key`` as a join with a table of ``rows`` rows needs.

    Spark deals the other side alike and doesn't merge the partitions.
    """
    if rows <= ROWS_PER_TASK:
        return df
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, rows // ROWS_PER_TASK + 1), key)


def _lacks_value(table: str):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[table]])


def _judged(forum: Forum, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """(id, keys, direct, gone) of each row, from its own values and the tables in ``parents``.

    ``direct`` marks a missing value or parent; ``gone`` also a parent that is
    gone itself.
    """
    keys = [(c, p) for t, c, p in FOREIGN_KEYS if t == table and p in parents]
    columns = dict.fromkeys(["id", *[c for t, c, _ in FOREIGN_KEYS if t == table]])
    size = forum.table(table).count()
    rows = once(_spread(forum.table(table).select(*columns, _lacks_value(table).alias("direct")), "id", size))
    rows = rows.withColumn("gone", F.col("direct"))
    for column, parent in keys:
        state = parents[parent].select(F.col("id").alias(column), F.col("gone").alias("parent_gone"))
        if parent != table:  # most rows may have no parent of their own kind, a skew that adaptive execution splits
            state = _spread(state, column, size)
        missing = F.col(column).isNotNull() & F.col("parent_gone").isNull()
        rows = rows.join(state, column, "left").withColumns({
            "direct": F.col("direct") | missing,
            "gone": F.col("gone") | missing | F.coalesce("parent_gone", F.lit(False))}).drop("parent_gone")
    return rows


def gone_with_ancestors(store: StepTables, nodes: DataFrame) -> DataFrame:
    """(id, gone) of each node: whether it or any of its ancestors is ``gone``.

    ``nodes`` has ``id``, ``parent_id`` and ``gone``. Nodes on a cycle stay unless
    one of them, or an ancestor, is gone.
    """
    state = store.keep(nodes.select("id", F.col("parent_id").alias("ahead"), "gone"))
    is_open, before = F.col("ahead").isNotNull() & ~F.col("gone"), None
    while True:
        # While a row with an end ahead is open, an ancestor of it closes in each round: if none did, only cycles are left.
        left = state.where(is_open).count()
        if left in (0, before):
            return state.select("id", "gone")
        ahead = state.select(F.col("id").alias("ahead"), F.col("ahead").alias("next"), F.col("gone").alias("ahead_gone"))
        moved = state.where(is_open).join(ahead, "ahead", "left").select(
            "id", F.col("next").alias("ahead"), F.coalesce("ahead_gone", F.lit(False)).alias("gone"))
        state, before = store.keep(state.where(~is_open).unionByName(moved)), left


def left_out_rows(store: StepTables, forum: Forum) -> DataFrame:
    """(table_name, row_id, direct) of every row outside the largest consistent copy."""
    judged = {"users": store.keep(_judged(forum, "users", {}))}
    judged["questions"] = store.keep(_judged(forum, "questions", judged))
    ids = forum.replies.select("id").distinct().withColumn("gone", F.lit(False))
    replies = store.keep(_judged(forum, "replies", judged | {"replies": ids}))
    spread = gone_with_ancestors(store, replies)
    judged["replies"] = replies.drop("gone").join(spread, "id")
    for table in ("question_follows", "question_likes"):
        judged[table] = _judged(forum, table, {p: judged[p] for p in ("users", "questions")})
    return reduce(DataFrame.unionByName, [
        rows.where("gone").select(F.lit(t).alias("table_name"), F.col("id").alias("row_id"), "direct")
        for t, rows in judged.items()])


def write_consistent_copy(spark: SparkSession, forum: Forum, target_dir: str) -> DataFrame:
    """Write the largest consistent copy of the forum; returns the rows left out.

    ``target_dir`` gets the five tables, and below ``quarantine`` the rows left out
    with all their columns. Repeated rows collapse to one. No value is changed.
    """
    store = StepTables(spark, "consistent-copy")
    left_out = store.keep(left_out_rows(store, forum))
    store.keep_only(left_out)
    for table in FORUM_TABLES:
        rows = forum.table(table)
        size = rows.count()
        ids = left_out.where(F.col("table_name") == table).select(F.col("row_id").alias("id"), "direct")
        # Written first, so that their real size decides whether all rows must be shuffled to meet them.
        repeated = store.keep(_spread(rows.select("id"), "id", size).groupBy("id").count().where("count > 1")
                              .join(ids, "id", "left_anti").select("id"))
        apart = store.keep(repeated.union(ids.select("id")))
        single = rows.join(_spread(apart, "id", size), "id", "left_anti")
        copies = once(rows.join(_spread(repeated, "id", size), "id", "left_semi"))
        write_table(single.unionByName(copies), target_dir, table)
        once(rows.join(_spread(ids, "id", size), "id")).write.parquet(f"{target_dir}/quarantine/{table}.parquet")
    store.keep_only(left_out)
    return left_out
