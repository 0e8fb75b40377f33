"""How tightly each member is tied into the group of members who reply to one another.

A member's core number is found without peeling the graph layer by layer: it
starts at the member's number of links and falls to the largest k for which k
linked members have at least k themselves. Once no number falls, all are exact.
Every round counts links per member and number first, so a member linked to a
third of all others costs a few rows. Long lists of members are met by merge joins:
broadcast, they would pass through Spark's driver in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.graphs import reply_links
from agora.sources.forum import Forum
from agora.sources.steps import StepTables


def core_numbers(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, links, core) for every node with a link; repeated edges and loops don't count."""
    store = StepTables(edges.sparkSession, "cores")
    pairs = edges.select(F.col(src).alias("node"), F.col(dst).alias("other")).where("node <> other")
    pairs = store.keep(pairs.union(pairs.select("other", "node")).distinct())
    state = store.keep(pairs.groupBy("node").agg(F.count("*").alias("links")).select(
        "node", "links", F.col("links").alias("core"), F.lit(True).alias("fell")))
    downward = Window.partitionBy("node").orderBy(F.desc("level"))
    while not state.where("fell").isEmpty():
        # Only members linked to one whose number fell can fall themselves.
        stirred = pairs.join(state.where("fell").select(F.col("node").alias("other")), "other", "left_semi").select(
            "node").distinct()
        levels = (pairs.join(stirred, "node", "left_semi")
                  .join(state.select(F.col("node").alias("other"), F.col("core").alias("level")).hint("merge"), "other")
                  .groupBy("node", "level").agg(F.count("*").alias("n"))
                  .withColumn("reached", F.sum("n").over(downward))
                  .groupBy("node").agg(F.max(F.least("level", "reached")).alias("bound")))
        fallen = store.keep(state.join(levels.hint("merge"), "node", "left").select(
            "node", "links", F.least("core", "bound").alias("core"),
            F.coalesce(F.col("bound") < F.col("core"), F.lit(False)).alias("fell")))
        store.keep_only(pairs, fallen)
        state = fallen
    return state.select("node", "links", "core")


def user_reply_cores(forum: Forum) -> DataFrame:
    """Links and core number of every member who replied to another or was replied to."""
    return core_numbers(reply_links(forum)).withColumnRenamed("node", "user_id")
