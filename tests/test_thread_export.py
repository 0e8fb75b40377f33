"""Thread export: paths equal a plain walk up the parent links; the write keeps every row."""

from __future__ import annotations

import os

import pandas as pd

from agora.operators import threads
from agora.session import scratch_path
from agora.sources.forum import load_forum


def _walk_paths(replies: pd.DataFrame) -> dict[int, list[int]]:
    parent = {int(r.id): (None if pd.isna(r.parent_id) else int(r.parent_id))
              for r in replies.itertuples()}
    paths = {}
    for rid in parent:
        path, seen, cur = [rid], {rid}, parent[rid]
        while cur is not None and cur in parent and cur not in seen:
            path.append(cur)
            seen.add(cur)
            cur = parent[cur]
        paths[rid] = path[::-1]
    return paths


def test_paths_match_a_plain_walk(spark, sf_small):
    forum = load_forum(spark, sf_small)
    export = threads.question_thread_export(forum).toPandas()
    replies = pd.read_parquet(os.path.join(sf_small, "replies.parquet")).drop_duplicates("id")
    questions = pd.read_parquet(os.path.join(sf_small, "questions.parquet")).drop_duplicates("id")
    want = _walk_paths(replies)
    with_replies = export[export.reply_id.notna()]
    assert len(with_replies) == replies.question_id.isin(questions.id).sum()
    for row in with_replies.itertuples():
        assert list(row.path) == want[int(row.reply_id)]
        assert row.depth == len(row.path) - 1
    bare = export[export.reply_id.isna()]
    assert set(bare.question_id) == set(questions.id) - set(replies.question_id)


def test_write_round_trip(spark, sf_tiny):
    export = threads.question_thread_export(load_forum(spark, sf_tiny))
    out = scratch_path(spark, "thread-export")
    threads.write_thread_export(export, out, files=4)
    back = spark.read.json(out)
    assert back.count() == export.count()
    assert back.select("reply_id").distinct().count() == export.select("reply_id").distinct().count()
