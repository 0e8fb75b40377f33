"""Questions with nearly the same likers equal a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from agora.operators.shared_likers import may_be_similar, shared_likers
from agora.sources.schemas import QUESTION_LIKES


def test_equals_comparing_all_pairs(spark):
    pick = random.Random(8)
    sets = {}
    for topic in range(12):
        fans = pick.sample(range(200), 12)
        for q in range(topic * 10, topic * 10 + 6):
            sets[q] = {m for m in fans if pick.random() < 0.85} | {0}
    sets |= {500 + i: {1, 2, 3, 4} for i in range(30)}           # equal sets
    sets |= {600: set(range(200)), 601: set(range(190)), 602: {5, 6}, 603: {5, 6}, 604: {1, 2, 3, 4, 5}}
    rows = [(i, m, q) for i, (q, m) in enumerate((q, m) for q, s in sets.items() for m in s)]
    rows += rows[:20] + [(9001, None, 1), (9002, 5, None)]
    likes = spark.createDataFrame(rows, QUESTION_LIKES)
    for limit in (0.6, 0.5, 0.9):
        large = {q: s for q, s in sets.items() if len(s) >= 3}
        first = {q: min(p for p in large if large[p] == s) for q, s in large.items()}
        expected = {(f, q, 1.0) for q, f in first.items() if q != f}
        for a, b in combinations(sorted(set(first.values())), 2):
            similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if similarity >= limit:
                expected.add((a, b, similarity))
        got = shared_likers(likes, limit).collect()
        assert {(r.question_id, r.similar_id, r.similarity) for r in got} == expected
        assert len(got) == len(expected) > 30
    assert shared_likers(likes.limit(0)).count() == 0


def test_few_shared_leading_members_rule_a_pair_out(spark):
    # Two sets of ten need six common members for 0.4; three can follow the leading seven.
    pairs = spark.createDataFrame([(10, 10, n) for n in range(1, 8)] + [(3, 3, 1)], "size long, other_size long, shared long")
    assert {tuple(r) for r in pairs.filter(may_be_similar(0.4)).collect()} == {(10, 10, n) for n in range(3, 8)} | {(3, 3, 1)}
