"""Names at any save and reply cores, against plain replays of small and stored tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from agora.operators import cores
from agora.operators.cores import core_numbers
from agora.operators.graphs import reply_links
from agora.operators.name_history import names_at, user_name_history
from agora.plans import jobs
from agora.sources.forum import load_forum
from agora.sources.schemas import USER_CHANGES, USERS


def test_names_at_any_save(spark):
    pick = random.Random(3)
    users = [(0, "zero"), (2, "a"), (2, "a"), (5, None), (7, "b")]
    # Member 2 gets most saves; 8 and 9 are added on the way and named before and after.
    saves = [(seq, pick.choice([2, 2, 2, 2, 0, 5, 8, 9, 77, None]), pick.choice(["a", "A", "b", "b ", None]))
             for seq in range(10, 400, 3)]
    history = user_name_history(spark.createDataFrame(users, USERS), spark.createDataFrame(saves, USER_CHANGES)).cache()
    names, largest = dict(users), 7
    assert names_at(history, 0).count() == len(names)
    for seq, user, name in saves:
        if name is not None and user is None:
            largest += 1
            names[largest] = name
        elif name is not None and user in names:
            names[user] = name
        if seq % 5 == 0:
            assert {tuple(r) for r in names_at(history, seq).collect()} == set(names.items())


def plain_cores(edges):
    linked = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            linked[a].add(b)
            linked[b].add(a)
    links, cores, k = {n: len(o) for n, o in linked.items()}, {}, 0
    while linked:
        weakest = min(linked, key=lambda n: len(linked[n]))
        k = max(k, len(linked[weakest]))
        cores[weakest] = k
        for other in linked.pop(weakest):
            linked[other].discard(weakest)
    return {(n, links[n], cores[n]) for n in cores}


def test_cores_equal_peeling(spark, sf_small):
    pick = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 130)]
    dense = [(a, b) for a in range(12) for b in range(a) if pick.random() < 0.8]
    star = [(50, i) for i in range(200, 400)]
    edges = chain + dense + star + dense[:9] + [(3, 3), (None, 4), (3, 50), (50, 100)]
    got = core_numbers(spark.createDataFrame(edges, "src long, dst long"))
    assert {tuple(r) for r in got.collect()} == plain_cores(edges)
    stored = [(r.src, r.dst) for r in reply_links(load_forum(spark, sf_small)).collect()]
    assert {tuple(r) for r in jobs.user_reply_cores(spark, sf_small).collect()} == plain_cores(stored)
    assert core_numbers(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_core_rounds_broadcast_no_list_of_all_members(spark, monkeypatch):
    written = []
    keep = cores.StepTables.keep
    monkeypatch.setattr(cores.StepTables, "keep", lambda store, df: written.append(df) or keep(store, df))
    core_numbers(spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long"))
    rounds = [df._jdf.queryExecution().executedPlan().toString() for df in written if "fell" in df.columns][1:]
    assert rounds
    for plan in rounds:
        assert re.search(r"SortMergeJoin \[node#\d+L?\], \[node#\d+L?\], LeftOuter", plan), plan
        assert re.search(r"SortMergeJoin \[other#\d+L?\], \[other#\d+L?\], Inner", plan), plan
