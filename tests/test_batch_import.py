"""The chained import against a plain replay of every draft in turn."""

from __future__ import annotations

import os
from itertools import groupby

import pytest

from agora.plans.batch_import import import_batches
from agora.plans.jobs import forum_batch_import
from agora.session import scratch_path
from agora.sources.forum import Forum, load_forum, read_table
from agora.sources.io import load_copy
from agora.sources.schemas import ALL_SCHEMAS, FORUM_SCHEMAS, FORUM_TABLES

BATCHES = ("user_changes", "question_drafts", "reply_drafts", "edge_drafts")


def lowest(rows, column):
    found = {}
    for r in rows:
        if r[column] is not None:
            found[r[column]] = min(r["id"], found.get(r[column], r["id"]))
    return found


def replay(tables, batches):
    """(tables by name as lists of dicts, outcomes) after applying all drafts one by one."""
    out, t = {}, {n: list({tuple(r.items()): r for r in rows}.values()) for n, rows in tables.items()}

    def add(table, source, draft, **values):
        new = {"id": max((r["id"] for r in t[table]), default=0) + 1, **values}
        t[table].append(new)
        out[source, draft["seq"]] = ("inserted", table, new["id"], *[new.get(k) for k in ("author_id", "question_id", "parent_id")])
        return new

    def other(source, draft, outcome):
        out[source, draft["seq"]] = (outcome, None, None, None, None, None)

    saves = sorted(batches["user_changes"], key=lambda d: d["seq"])
    known = {r["id"]: r for r in t["users"]}
    last = {d["id"]: d["seq"] for d in saves if d["name"] is not None and d["id"] in known}
    for d in saves:
        if d["name"] is None:
            other("user_changes", d, "rejected")
        elif d["id"] is None:
            add("users", "user_changes", d, name=d["name"])
        elif last.get(d["id"]) == d["seq"]:
            known[d["id"]]["name"] = d["name"]
            out["user_changes", d["seq"]] = ("updated", "users", d["id"], None, None, None)
        else:
            other("user_changes", d, "ignored")
    names = lowest(t["users"], "name")
    for d in sorted(batches["question_drafts"], key=lambda d: d["seq"]):
        if d["title"] is None or d["body"] is None:
            other("question_drafts", d, "rejected")
        else:
            add("questions", "question_drafts", d, title=d["title"], body=d["body"], author_id=names.get(d["author_name"]))
    titles = lowest(t["questions"], "title")
    ordered = sorted(batches["reply_drafts"], key=lambda d: (d["batch"], d["seq"]))
    for _, drafts in groupby(ordered, key=lambda d: d["batch"]):
        bodies = lowest(t["replies"], "body")
        for d in drafts:
            question, author = titles.get(d["question_title"]), names.get(d["author_name"])
            if None in (d["body"], question, author):
                other("reply_drafts", d, "rejected")
            else:
                add("replies", "reply_drafts", d, body=d["body"], question_id=question, author_id=author,
                    parent_id=bodies.get(d["parent_body"]))
    for d in sorted(batches["edge_drafts"], key=lambda d: d["seq"]):
        table = {"like": "question_likes", "follow": "question_follows"}.get(d["kind"])
        if table:
            add(table, "edge_drafts", d, author_id=d["author_id"], question_id=d["question_id"])
        else:
            other("edge_drafts", d, "rejected")
    return t, out


def check(spark, forum, frames):
    target = scratch_path(spark, "batch-import-test")
    got = import_batches(spark, forum, *[frames[b] for b in BATCHES], target).collect()
    tables, outcomes = replay({t: [r.asDict() for r in forum.table(t).collect()] for t in FORUM_TABLES},
                              {b: [r.asDict() for r in frames[b].collect()] for b in BATCHES})
    assert len(got) == len(outcomes)
    assert {(r.source, r.seq): tuple(r)[2:] for r in got} == outcomes
    written = load_copy(spark, target)
    for t in FORUM_TABLES:
        assert set(written.table(t).collect()) == {
            tuple(r[c] for c in FORUM_SCHEMAS[t].names) for r in tables[t]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_batches(spark, sf_tiny, folder):
    path = next((p for p in (os.path.join(os.path.dirname(sf_tiny), folder),
                             os.path.join(os.path.dirname(os.path.dirname(sf_tiny)), folder)) if os.path.isdir(p)), None)
    if path is None:
        pytest.skip("no dirty copy of the tables")
    check(spark, load_forum(spark, path), {b: read_table(spark, path, b) for b in BATCHES})


def test_drafts_name_rows_of_the_same_run(spark):
    # Made-up drafts: a new member asks, and replies answer that question and one another.
    drafts = dict(
        user_changes=[(1, None, "Zoe"), (2, 5, "Max"), (3, 5, "Mia"), (4, 9, "x"), (5, None, None)],
        question_drafts=[(1, "Why?", "b", "Zoe"), (2, "How?", "b", "Mia"), (3, "Old?", "b", "Ann"), (4, None, "b", "Zoe")],
        reply_drafts=[(1, 2, "second", "Why?", "Mia", "first"), (2, 1, "first", "Why?", "Zoe", "second"),
                      (3, 3, "third", "Why?", "Ann", None)],
        edge_drafts=[(1, "like", 1, 6), (2, "Like", 1, 6), (3, "follow", None, None), (4, "like", 2, 5)])
    frames = {n: spark.createDataFrame(r, ALL_SCHEMAS[n]) for n, r in drafts.items()}
    tables = {t: [(5, "Ann")] if t == "users" else [] for t in FORUM_TABLES}
    check(spark, Forum(**{t: spark.createDataFrame(r, FORUM_SCHEMAS[t]) for t, r in tables.items()}), frames)
    empty = {n: f.limit(0) for n, f in frames.items()}
    check(spark, Forum(**{t: spark.createDataFrame([], FORUM_SCHEMAS[t]) for t in FORUM_TABLES}), empty)


def test_job_covers_every_draft(spark, sf_tiny):
    drafts = sum(read_table(spark, sf_tiny, b).count() for b in BATCHES)
    assert forum_batch_import(spark, sf_tiny).count() == drafts
