"""Graph jobs against plain Python, sketches and near duplicates against exact answers."""

from __future__ import annotations

import itertools
import os
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from agora.operators import graphs, sketches, threads
from agora.plans import jobs
from agora.sources.forum import load_forum
from tests.compare import duckdb_frame


def _table(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet")).drop_duplicates("id")


def _reply_links(base):
    """(replier, replied member, reply id) as the reply graph defines them."""
    replies = _table(base, "replies")
    questions = _table(base, "questions")
    by_id = dict(zip(replies.id, replies.author_id))
    q_author = dict(zip(questions.id, questions.author_id))
    links = []
    for r in replies.itertuples():
        if pd.isna(r.author_id):
            continue
        if pd.isna(r.parent_id):
            other = q_author.get(r.question_id)
        else:
            other = by_id.get(r.parent_id)
        if other is None or pd.isna(other) or int(other) == int(r.author_id):
            continue
        links.append((int(r.author_id), int(other), int(r.id)))
    return links


def test_components_match_union_find(spark, sf_small):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in _reply_links(sf_small):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    want = {v: (min(m), len(m)) for m in groups.values() for v in m}
    got = {r.user_id: (r.component_id, r.size)
           for r in graphs.user_reply_components(load_forum(spark, sf_small)).collect()}
    assert got == want


def test_influence_rank_matches_power_iteration(spark, sf_small):
    weights = Counter()
    for a, b, rid in set(_reply_links(sf_small)):
        weights[(a, b)] += 1
    nodes = sorted({v for pair in weights for v in pair})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[index[a]] += w
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * score[out == 0].sum() / n
        for (a, b), w in weights.items():
            new[index[b]] += 0.85 * score[index[a]] * w / out[index[a]]
        done = np.abs(new - score).sum() < 1e-14
        score = new
        if done:
            break
    got = graphs.user_influence_rank(load_forum(spark, sf_small)).collect()
    assert len(got) == n
    assert abs(sum(r.score for r in got) - 1.0) < 1e-9
    for r in got:
        assert abs(r.score - score[index[r.user_id]]) < 1e-9
    order = sorted(nodes, key=lambda v: (-score[index[v]], v))
    ranks = {r.user_id: r.rank for r in got}
    assert [ranks[v] for v in order[:20]] == list(range(1, 21))


def test_distinct_likers_within_bounds(spark, sf_small):
    exact = duckdb_frame(sf_small, sketches.EXACT_DISTINCT_LIKERS_SQL)
    want = dict(zip(exact.iloc[:, 0], exact.iloc[:, 1]))
    got = {r.question_id: r.estimated_likers
           for r in jobs.approx_distinct_likers(spark, sf_small).collect()}
    assert set(got) == set(want)
    errors = [abs(got[q] - w) / w if w else got[q] for q, w in want.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_questions_within_bounds(spark, sf_small):
    likes = pd.read_parquet(os.path.join(sf_small, "question_likes.parquet"))
    likes = likes[likes.question_id.notna()].drop_duplicates("id")
    counts = likes.groupby("question_id").id.nunique()
    total = len(likes)
    got = {r.question_id: r.estimated_likes
           for r in jobs.approx_heavy_questions(spark, sf_small).collect()}
    must = set(counts[counts >= 0.001 * total].index)
    assert must <= set(got)
    for q, est in got.items():
        assert counts[q] >= (0.001 - 0.0001) * total
        assert abs(est - counts[q]) <= 0.0001 * total


def test_like_count_quantiles_within_rank_bounds(spark, sf_small):
    values = duckdb_frame(sf_small, """
        SELECT q.id, count(DISTINCT l.id) AS n FROM (SELECT DISTINCT id FROM questions) q
        LEFT JOIN question_likes l ON l.question_id = q.id GROUP BY q.id""").n.sort_values()
    values = values.to_numpy()
    total = len(values)
    got = jobs.approx_like_count_quantiles(spark, sf_small).orderBy("p").collect()
    assert [r.p for r in got] == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        low = np.searchsorted(values, r.likes, side="left")
        high = np.searchsorted(values, r.likes, side="right")
        assert low <= r.p * total + 0.001 * total and high >= r.p * total - 0.001 * total
    assert [r.likes for r in got] == sorted(r.likes for r in got)


def _shingle_set(text):
    words = unicodedata.normalize("NFC", text).lower().split()
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def _near_duplicates_by_brute_force(texts):
    sets = {i: _shingle_set(t) for i, t in texts.items() if t is not None}
    sets = {i: s for i, s in sets.items() if s}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        out[(a, b)] = j
    return out


def test_near_duplicates_on_questions(spark, sf_small):
    questions = _table(sf_small, "questions")
    exact = _near_duplicates_by_brute_force(dict(zip(questions.id, questions.body)))
    got = {(r.question_a, r.question_b): r.similarity
           for r in jobs.near_duplicate_questions(spark, sf_small).collect()}
    assert {p for p, j in exact.items() if j >= 0.9} <= set(got)
    assert all(exact[p] >= 0.7 and abs(s - exact[p]) <= 0.1 for p, s in got.items())


def test_long_threads_and_cycles_have_no_depth_limit(spark, sf_tiny):
    forum = load_forum(spark, sf_tiny)
    links = [(i, i - 1 if i > 1 else None) for i in range(1, 301)] + [(400, 402), (401, 400), (402, 401), (500, 999)]
    replies = spark.createDataFrame([(i, p, 1, 1, "made up") for i, p in links],
                                    "id bigint, parent_id bigint, question_id bigint, author_id bigint, body string")
    got = {r.reply_id: (r.depth, r.root_id, r.broken)
           for r in threads.reply_depth(forum.with_table("replies", replies)).collect()}
    assert got == ({i: (i - 1, 1, False) for i in range(1, 301)}
                   | {i: (None, None, True) for i in (400, 401, 402)} | {500: (0, 500, True)})
