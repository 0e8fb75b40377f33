"""Connected components of an undirected graph, as DataFrame rounds.

Each round lets every node point at its lowest neighbour, follows the
pointers to their roots by repeated doubling, and contracts the edges onto
the roots. The edge table shrinks every round and the loop ends when no edge
is left, so long chains and large stars finish in few rounds. Only an
emptiness test reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.steps import StepTables


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per node of ``edges``: ``node`` and ``component``, its lowest reachable node.

    Edges count in both directions. Rows with a NULL end or equal ends join
    nothing; their nodes are left out unless another edge names them.
    """
    store = StepTables(edges.sparkSession, "components")
    pairs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u <> v")
    pairs = store.keep(pairs.union(pairs.select("v", "u")).distinct())
    labels = pairs.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    while not pairs.isEmpty():
        roots = _roots(store, pairs)
        steps = roots.select(F.col("u").alias("component"), "root")
        labels = store.keep(
            labels.join(steps, "component", "left")
            .select("node", F.coalesce("root", "component").alias("component")))
        left = roots.select("u", F.col("root").alias("ru"))
        right = roots.select(F.col("u").alias("v"), F.col("root").alias("rv"))
        pairs = store.keep(
            pairs.join(left, "u").join(right, "v").where("ru <> rv")
            .select(F.col("ru").alias("u"), F.col("rv").alias("v")).distinct())
        store.keep_only(labels, pairs)
    return labels


def _roots(store: StepTables, pairs: DataFrame) -> DataFrame:
    """``u`` and the end of its chain of lowest neighbours, as ``root``."""
    roots = store.keep(pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("root")))
    while True:
        ahead = roots.select(F.col("u").alias("root"), F.col("root").alias("next"))
        jumped = store.keep(roots.join(ahead, "root").selectExpr(
            "u", "next AS root", "next <> root AS moved"))
        roots = jumped.select("u", "root")
        if jumped.where("moved").isEmpty():
            return roots
