"""Imports append to their tables, and a batch imported twice adds nothing."""

from __future__ import annotations

import pytest

from agora.operators.mutations import reply_import
from agora.plans import jobs
from agora.session import scratch_path
from agora.sources.additions import with_added
from agora.sources.forum import read_table
from agora.sources.schemas import QUESTIONS, REPLIES, REPLY_DRAFTS, USERS


@pytest.mark.parametrize("job, tables", [
    (jobs.question_import, ["questions"]),
    (jobs.reply_import, ["replies"]),
    (jobs.edge_import, ["question_likes", "question_follows"]),
])
def test_old_and_new_rows_read_back_as_one_table(spark, sf_tiny, job, tables):
    folder = scratch_path(spark, "import-test")
    new = job(spark, sf_tiny, folder)
    again = job(spark, sf_tiny, folder)
    assert new.count() > 0
    assert new.exceptAll(again).isEmpty() and again.exceptAll(new).isEmpty()
    for name in tables:
        stored = read_table(spark, sf_tiny, name)
        mine = new.where(new.table_name == name) if len(tables) > 1 else new
        want = stored.unionByName(mine.select(*stored.columns))
        got = with_added(stored, folder, name)
        assert got.schema.names == stored.schema.names
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
        assert mine.join(stored, "id", "left_semi").isEmpty()


def test_names_titles_and_parents_resolve_to_the_lowest_exact_match(spark):
    # Made-up drafts in two rounds.
    users = spark.createDataFrame([(4, "Ann"), (2, "Ann"), (1, "ann"), (3, " Ann")], USERS)
    questions = spark.createDataFrame([(9, "Why?", "", 1), (8, "Why?", "", 1), (7, "why?", "", 1)], QUESTIONS)
    replies = spark.createDataFrame([(20, "yes", 8, 1, None), (30, "yes", 9, 1, None)], REPLIES)
    drafts = [(1, 1, "new", "Why?", "Ann", "yes"), (2, 1, "a", "Why?", "ann", "new"), (3, 2, "b", "why?", " Ann", "new"),
              (4, 2, "c", "Why? ", "Ann", None), (5, 2, "d", "Why?", "ANN", None), (6, 2, None, "Why?", "Ann", None),
              (7, 2, "e", "Why?", "Ann", "nothing like it")]
    result = reply_import(replies, questions, users, spark.createDataFrame(drafts, REPLY_DRAFTS))
    assert {(r.seq, r.id, r.question_id, r.author_id, r.parent_id) for r in result.rows.collect()} == {
        (1, 31, 8, 2, 20), (2, 32, 8, 1, None), (3, 33, 7, 3, 31), (7, 34, 8, 2, None)}
    assert {r.seq for r in result.rejected.collect()} == {4, 5, 6}
