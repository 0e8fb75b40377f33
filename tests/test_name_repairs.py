"""Suggested authors against a comparison of every pair of names."""

from __future__ import annotations

import unicodedata
from collections import Counter

from agora.operators.name_repairs import draft_author_repairs


def fold(name: str) -> str:
    return unicodedata.normalize("NFC", name).strip().lower()


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def compare_all(users, names, limit=2):
    known = {n for _, n in users}
    members = {(i, n, fold(n)) for i, n in users if n is not None}
    found = set()
    for name, drafts in Counter(n for n in names if n is not None and n not in known).items():
        wanted = fold(name)
        close = [(distance(wanted, f), i, n) for i, n, f in members if abs(len(f) - len(wanted)) <= limit]
        if close and min(close)[0] <= limit:
            best = min(close)
            found.add((name, best[1], best[2], best[0], drafts))
    return found


def test_made_up_names(spark):
    users = [(5, "Ann Lee"), (3, "ann lee"), (3, "ann lee"), (7, None), (8, ""), (9, "Zoë"), (10, "Al"), (11, "x" * 500),
             (12, "Maria Gomez"), (13, "Mario Gomez"), (14, "\U0001f600\U0001f600abc")]
    names = ["Ann Lee", " ANN LEE", "An Lee", "nAn Lee", "Zoë ", "Zo", "a", "ab", "abcdef", None, None, "x" * 498, "x" * 497,
             "Marix Gomez", "Marix Gomez", "MariaGomes", "aria Gomezz", "\U0001f600abc", " ", "Gomez Maria"]
    questions = spark.createDataFrame([(n,) for n in names[::2]], "author_name string")
    replies = spark.createDataFrame([(n,) for n in names[1::2]], "author_name string")
    table = spark.createDataFrame(users, "id long, name string")
    rows = [tuple(r) for r in draft_author_repairs(table, questions, replies).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == compare_all(users, names)
    assert (" ANN LEE", 3, "ann lee", 0, 1) in rows and ("Marix Gomez", 12, "Maria Gomez", 1, 2) in rows
    assert draft_author_repairs(table.limit(0), questions, replies).count() == 0


def test_stored_names(spark, sf_tiny):
    users, questions, replies = (spark.read.parquet(f"{sf_tiny}/{t}.parquet")
                                 for t in ("users", "question_drafts", "reply_drafts"))
    names = [r.author_name for t in (questions, replies) for r in t.select("author_name").collect()]
    expected = compare_all([tuple(r) for r in users.select("id", "name").collect()], names)
    assert {tuple(r) for r in draft_author_repairs(users, questions, replies).collect()} == expected
