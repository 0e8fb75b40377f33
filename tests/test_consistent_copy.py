"""The consistent copy against repeated plain removal, with deep threads and cycles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from agora.operators import consistency
from agora.operators.consistency import write_consistent_copy
from agora.session import scratch_path
from agora.sources.forum import Forum, load_forum
from agora.sources.io import load_copy
from agora.sources.schemas import FOREIGN_KEYS, FORUM_SCHEMAS, FORUM_TABLES, REQUIRED_COLUMNS


def plain_removal(tables: dict[str, set]) -> tuple[dict[str, dict], set]:
    """(rows kept by id, rows left out), removing row after row until none breaks a constraint."""
    rows = {t: {r.id: r for r in found} for t, found in tables.items()}
    left_out = set()
    while True:
        broken = set()
        for t in FORUM_TABLES:
            for i, r in rows[t].items():
                if (any(r[c] is None for c in REQUIRED_COLUMNS[t])
                        or any(r[c] is not None and r[c] not in rows[p] for u, c, p in FOREIGN_KEYS if u == t)):
                    broken.add((t, i))
        if not broken:
            return rows, left_out
        direct = not left_out  # only the first removal sees every stored row
        left_out |= {(t, i, direct) for t, i in broken}
        for t, i in broken:
            del rows[t][i]


def check(spark, forum: Forum) -> set:
    target = scratch_path(spark, "consistent-test")
    left_out = {tuple(r) for r in write_consistent_copy(spark, forum, target).collect()}
    stored = {t: set(forum.table(t).collect()) for t in FORUM_TABLES}
    kept, expected = plain_removal(stored)
    assert left_out == expected
    copy = load_copy(spark, target)
    for t in FORUM_TABLES:
        rows = copy.table(t).collect()
        assert len(rows) == len(kept[t]) and set(rows) == set(kept[t].values())
        quarantined = spark.read.parquet(f"{target}/quarantine/{t}.parquet")
        assert {(t, r.id, r.direct) for r in quarantined.collect()} == {x for x in left_out if x[0] == t}
        assert set(FORUM_SCHEMAS[t].names) < set(quarantined.columns)
    return left_out


def test_stored_tables(spark, sf_tiny):
    assert check(spark, load_forum(spark, sf_tiny))


def test_odd_tables(spark, sf_tiny):
    odd = os.path.join(os.path.dirname(os.path.dirname(sf_tiny)), "odd")
    odd = odd if os.path.isdir(odd) else os.path.join(os.path.dirname(sf_tiny), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    assert check(spark, load_forum(spark, odd))


def test_long_chains_and_cycles(spark):
    # Made-up threads: (id, body, question, author, parent).
    users = [(1, "a"), (2, None), (3, "c")]
    questions = [(1, "t", "b", 1), (2, "t", "b", 2), (3, None, "b", None), (4, "t", "b", None)]
    chain = [(i, "x", 1, 1, i - 1 if i > 100 else None) for i in range(100, 200)]
    broken = [(i, None if i == 300 else "x", 1, 1, i - 1 if i > 300 else None) for i in range(300, 375)]
    cycle = [(i, "x", 1, 1, 400 + (i - 399) % 5) for i in range(400, 405)] + [(410, "x", 1, 3, 400)]
    bad_cycle = [(i, "x", 2 if i == 502 else 1, 1, 500 + (i - 499) % 7) for i in range(500, 507)]
    itself = [(600, "x", 1, 1, 600), (601, "x", 1, None, 600), (602, "x", 1, 1, 601), (603, "x", 1, 1, 999)]
    edges = [(1, 1, 1), (2, 2, 1), (3, 1, 2), (4, None, None), (5, 1, 77), (6, 3, 4), (6, 3, 4)]
    rows = dict(users=users, questions=questions, replies=chain + broken + cycle + bad_cycle + itself,
                question_follows=edges, question_likes=edges[::-1])
    left_out = check(spark, Forum(**{t: spark.createDataFrame(r, FORUM_SCHEMAS[t]) for t, r in rows.items()}))
    gone = {i for t, i, _ in left_out if t == "replies"}
    assert gone == {*range(300, 375), *range(500, 507), 601, 602, 603}


def test_empty_tables(spark):
    assert not check(spark, Forum(**{t: spark.createDataFrame([], s) for t, s in FORUM_SCHEMAS.items()}))


def test_tasks_stay_small_in_long_tables(spark, monkeypatch):
    monkeypatch.setattr(consistency, "ROWS_PER_TASK", 100)
    edges = [(i, i % 50, i % 40) for i in range(4000)] + [(7, 7, 7)]
    rows = dict(users=[(i, "a") for i in range(49)], questions=[(i, "t", "b", 1) for i in range(40)], replies=[],
                question_follows=[], question_likes=edges)
    forum = Forum(**{t: spark.createDataFrame(r, FORUM_SCHEMAS[t]) for t, r in rows.items()})
    target = scratch_path(spark, "consistent-test")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with tables too long to broadcast
    try:
        assert write_consistent_copy(spark, forum, target).count() == 80
    finally:
        spark.conf.set(threshold, before)
    files = load_copy(spark, target).question_likes.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in files) == 3920
    assert max(r["count"] for r in files) < 400
