"""Member graphs built from replies: connected groups and influence ranking.

A reply links its author with the author of what it answers: the parent
reply's author for a nested reply, the question's author for a top-level one.
Both jobs iterate DataFrame joins in a short driver loop; each round's state
is checkpointed to the session's reliable checkpoint folder, and only
convergence scalars (a count, a sum) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.components import connected_components
from agora.session import checkpoint_root
from agora.sources.forum import Forum


def _materialize(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reply_links(forum: Forum) -> DataFrame:
    """(src, dst, reply_id): the replier, the member replied to, and the reply.

    Nested replies point at their (existing) parent reply's author, top-level
    replies at their (existing) question's author. Links between NULL or equal
    members are dropped; members need not exist in users.
    """
    replies = forum.replies.select("id", "parent_id", "question_id", "author_id").dropDuplicates(
        ["id"])
    parents = replies.select(F.col("id").alias("parent_id"), F.col("author_id").alias("dst"))
    askers = (forum.questions.select(F.col("id").alias("question_id"),
                                     F.col("author_id").alias("dst"))
              .dropDuplicates(["question_id"]))
    nested = replies.filter(F.col("parent_id").isNotNull()).join(parents, "parent_id")
    top = replies.filter(F.col("parent_id").isNull()).join(askers, "question_id")
    links = nested.select(F.col("author_id").alias("src"), "dst", F.col("id").alias("reply_id"))
    links = links.unionByName(top.select(F.col("author_id").alias("src"), "dst",
                                         F.col("id").alias("reply_id")))
    return links.filter(F.col("src").isNotNull() & F.col("dst").isNotNull()
                        & (F.col("src") != F.col("dst")))


def user_reply_components(forum: Forum) -> DataFrame:
    """Connected groups of members who reply to one another, directly or not.

    Each group carries its lowest member id, however long its chains are.
    """
    labels = connected_components(reply_links(forum)).select(
        F.col("node").alias("v"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("user_id"),
                                               F.col("label").alias("component_id"),
                                               F.col("size").cast("long"))


def user_influence_rank(forum: Forum, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Stationary PageRank of the weighted reply graph, with a 1-based rank.

    Weights count distinct replies per (replier, replied) pair. Each round,
    every member passes ``damping`` of its score along its out-links in
    proportion to weight; members without out-links spread theirs evenly;
    everyone receives ``(1 - damping) / N``. Rounds stop when the total
    change is below ``tol``. The rank is numbered without a one-task window.
    """
    from agora.plans.ordering import rank_all

    weights = (reply_links(forum).groupBy("src", "dst")
               .agg(F.countDistinct("reply_id").alias("w")))
    out_total = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = _materialize(weights.join(out_total, "src")
                          .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")))
    nodes = _materialize(shares.select(F.col("src").alias("node"))
                         .unionByName(shares.select(F.col("dst").alias("node"))).distinct()
                         .join(out_total.select(F.col("src").alias("node"),
                                                F.lit(True).alias("has_out")), "node", "left"))
    count = nodes.count()
    if count == 0:
        empty = nodes.select(F.col("node").alias("user_id"), F.lit(0.0).alias("score"))
        return empty.withColumn("rank", F.lit(0).cast("long"))
    scores = _materialize(nodes.select("node", "has_out", F.lit(1.0 / count).alias("score")))
    base = (1.0 - damping) / count
    while True:
        dangling = scores.filter(F.col("has_out").isNull()).agg(F.sum("score")).first()[0] or 0.0
        passed = (shares.join(scores.select(F.col("node").alias("src"), "score"), "src")
                  .groupBy(F.col("dst").alias("node"))
                  .agg(F.sum(F.col("share") * F.col("score")).alias("inflow")))
        spread = damping * dangling / count
        updated = _materialize(scores.join(passed, "node", "left").select(
            "node", "has_out",
            (F.lit(base + spread) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("new"),
            F.col("score").alias("old")))
        delta = updated.agg(F.sum(F.abs(F.col("new") - F.col("old")))).first()[0]
        scores = updated.select("node", "has_out", F.col("new").alias("score"))
        if delta < tol:
            break
    ranked = rank_all(scores.select(F.col("node").alias("user_id"), "score"),
                      [F.col("score").desc(), F.col("user_id").asc()])
    return ranked.select("user_id", "score", "rank")
