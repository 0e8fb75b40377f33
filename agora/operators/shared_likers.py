"""Questions liked by largely the same members: a set-similarity join.

Counting the common members of all pairs would pair up every two questions that
anyone likes both of. Two sets as similar as asked must share one of their first
few members, in any fixed order, and be of similar size. The order puts members
with few likes first, so only questions that share a rarely seen member become
candidates. All members they share beyond these first ones are among the last
few of one of them, so most candidates are ruled out before their whole sets
are compared. Equal sets are folded to one question before the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.plans.ordering import with_consecutive_ids
from agora.sources.steps import StepTables

# Two fifths of all members who like either question like both.
SIMILARITY = 0.4
MIN_LIKERS = 3

# SQL for the same answer, used to test the operator (DuckDB dialect).
SHARED_LIKERS_SQL = """
WITH l AS (SELECT DISTINCT question_id AS q, author_id AS m FROM question_likes
           WHERE question_id IS NOT NULL AND author_id IS NOT NULL),
     s AS (SELECT q, count(*) AS n, list_sort(list(m)) AS members FROM l GROUP BY q HAVING count(*) >= {min_likers}),
     r AS (SELECT *, min(q) OVER (PARTITION BY members) AS first FROM s),
     u AS (SELECT * FROM r WHERE q = first),
     c AS (SELECT a.q AS qa, b.q AS qb, count(*) AS common
           FROM (l JOIN u USING (q)) a JOIN (l JOIN u USING (q)) b ON a.m = b.m AND a.q < b.q GROUP BY a.q, b.q)
SELECT qa AS question_id, qb AS similar_id, common AS common_likers, common / (x.n + y.n - common) AS similarity
FROM c JOIN u x ON x.q = qa JOIN u y ON y.q = qb WHERE common / (x.n + y.n - common) >= {similarity}
UNION ALL SELECT first, q, n, 1.0 FROM r WHERE q <> first"""


def may_be_similar(similarity: float) -> Column:
    """Whether two sets of ``size`` and ``other_size`` can be so similar if their leading members have ``shared`` in common.

    All other common members come after the leading ones of the same set, so
    there are no more of them than that set has left.
    """
    left = F.ceil(F.greatest("size", "other_size") * F.lit(similarity) - 1e-9) - 1
    needed = (F.col("size") + F.col("other_size")) * F.lit(similarity / (1 + similarity))
    return F.col("shared") + left >= needed - 1e-9


def shared_likers(likes: DataFrame, similarity: float = SIMILARITY, min_likers: int = MIN_LIKERS) -> DataFrame:
    """Pairs of questions whose sets of likers have a Jaccard similarity of ``similarity`` or more.

    Questions with exactly the same likers are each listed once, with the lowest
    of them, and only that one is compared with others. Questions with fewer
    than ``min_likers`` likers are left out.
    """
    store = StepTables(likes.sparkSession, "shared-likers")
    pairs = store.keep(likes.filter("question_id IS NOT NULL AND author_id IS NOT NULL").select(
        F.col("question_id").alias("question"), F.col("author_id").alias("member")).distinct())
    prints = [F.sum(F.xxhash64(F.lit(seed), F.col("member")).cast("decimal(38,0)")).alias(f"h{seed}") for seed in (1, 2)]
    sets = store.keep(pairs.groupBy("question").agg(F.count("*").alias("size"), *prints).filter(F.col("size") >= min_likers))
    firsts = store.keep(sets.groupBy("size", "h1", "h2").agg(F.min("question").alias("first")))
    equal = sets.join(firsts, ["size", "h1", "h2"]).filter("question <> first").select(
        F.col("first").alias("question_id"), F.col("question").alias("similar_id"), F.col("size").alias("common_likers"),
        F.lit(1.0).alias("similarity"))

    members = (pairs.join(firsts.select(F.col("first").alias("question"), "size"), "question")
               .join(pairs.groupBy("member").agg(F.count("*").alias("likes")), "member"))
    placed = store.keep(with_consecutive_ids(members, ["question", "likes", "member"], 0, "place").drop("likes"))
    begins = placed.groupBy("question").agg(F.min("place").alias("begin"))
    # Slightly more than needed, so that rounding loses no pair.
    needed = F.ceil(F.col("size") * F.lit(similarity) - 1e-9)
    leading = placed.join(begins, "question").filter(F.col("place") - F.col("begin") <= F.col("size") - needed)
    one = leading.select("member", "question", "size")
    two = leading.select("member", F.col("question").alias("other"), F.col("size").alias("other_size"))
    close = F.least("size", "other_size") >= F.greatest("size", "other_size") * F.lit(similarity) - 1e-9
    candidates = store.keep(one.join(two, "member").filter("question < other").filter(close)
                            .groupBy("question", "other", "size", "other_size").agg(F.count("*").alias("shared"))
                            .filter(may_be_similar(similarity)).drop("shared"))
    other = placed.select(F.col("question").alias("other"), "member")
    common = (candidates.join(placed.select("question", "member"), "question").join(other, ["other", "member"])
              .groupBy("question", "other", "size", "other_size").agg(F.count("*").alias("common_likers")))
    similar = common.withColumn(
        "similarity", F.col("common_likers") / (F.col("size") + F.col("other_size") - F.col("common_likers")))
    return equal.unionByName(similar.filter(F.col("similarity") >= similarity).select(
        F.col("question").alias("question_id"), F.col("other").alias("similar_id"), "common_likers", "similarity"))
