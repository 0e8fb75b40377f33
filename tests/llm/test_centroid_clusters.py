"""Embedding clusters against plain k-means on Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from agora.llm.centroid_clusters import CentroidLists, cluster_embeddings


def plain_clusters(rows, clusters, rounds, seed):
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    starts = sorted((v for v in vectors if v[0] is not None),
                    key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [v for _, v in starts[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in vectors:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    placed = [(i, *nearest(v)) for i, v in vectors]
    within = [sum(d for _, d, c in placed if c == n) for n in range(len(centroids))]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, within[c], sum(within), hashes[c]) for i, d, c in placed), key=str)


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(11)
    middles = rng.normal(size=(5, 6))
    rows = [(i, (middles[i % 5] + 0.4 * rng.normal(size=6)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(60)] + [rows[3], rows[3], (None, rows[4][1]), (400, [0.0] * 6)]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [math.nan] * 6), (904, [math.inf] * 6),
           (905, [None] + [1.0] * 5), (906, [1e300] * 6)]
    schema = "vec_id long, embedding array<double>, id string, cluster string, vector string"
    df = spark.createDataFrame([(*r, "x", "y", None) for r in rows + odd], schema).repartition(4)
    for clusters, rounds in ((7, 10), (1, 2), (40, 3)):
        got = sorted(map(tuple, cluster_embeddings(df, 6, clusters, rounds).collect()), key=str)
        assert got == plain_clusters(rows, clusters, rounds, 3)
    assert len(cluster_embeddings(df.where("vec_id < 3"), 6).select("centroid_sha256").distinct().collect()) == 3
    assert cluster_embeddings(df.limit(0), 6).collect() == []


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[4, 0], [0, 0], [0, 4], [0, 0], [9, 9]])
    number, distance = CentroidLists(centroids).nearest(np.array([[2, 0], [0, 0], [0, 2], [2, 2], [100, 100], [-5, 0]]))
    assert number.tolist() == [0, 1, 1, 0, 4, 1]
    assert distance.tolist() == [4, 0, 4, 8, 2 * 91 ** 2, 25]
