"""Like-count table: every batch counts exactly once, wherever a run stops."""

from __future__ import annotations

import os

import pytest

from agora.operators import count_merge
from agora.session import local_path, scratch_path

LIKES = [(1, 10, 1), (2, 11, 1), (2, 11, 1), (3, 12, 2), (4, 13, None), (5, 14, 70)]


@pytest.fixture
def root(spark):
    root = scratch_path(spark, "merge-test")
    likes = spark.createDataFrame(LIKES, "id bigint, author_id bigint, question_id bigint")
    count_merge.create_count_table(likes, root)
    return root


def _batch(spark, *question_ids):
    return spark.createDataFrame([(q,) for q in question_ids], "question_id bigint")


def _counts(spark, root):
    rows = count_merge.read_counts(spark, root).collect()
    assert len({r.question_id for r in rows}) == len(rows)
    return {r.question_id: r.number_of_likes for r in rows}


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(local_path(root)) for f in names if f.startswith("part-")}


def test_merge_adds_inserts_and_counts_a_batch_once(spark, root):
    assert _counts(spark, root) == {1: 2, 2: 1, 70: 1}
    before = _files(root)
    batch = _batch(spark, 2, 9, 9, None)
    for _ in range(2):
        count_merge.merge_like_batch(root, batch)
        assert _counts(spark, root) == {1: 2, 2: 2, 9: 2, 70: 1}
    assert before.items() <= _files(root).items()  # files of other batches stay as they are


def test_a_stopped_batch_can_be_retried_after_another(spark, root):
    # The first row is counted before the second one fails.
    broken = _batch(spark, 1, 5).selectExpr("if(question_id = 5, raise_error('stopped'), question_id) AS question_id")
    with pytest.raises(Exception, match="stopped"):
        count_merge.merge_like_batch(root, broken, "a")
    assert _counts(spark, root) == {1: 2, 2: 1, 70: 1}
    count_merge.merge_like_batch(root, _batch(spark, 1), "b")
    count_merge.merge_like_batch(root, _batch(spark, 1, 5), "a")
    assert _counts(spark, root) == {1: 4, 2: 1, 5: 1, 70: 1}
    count_merge.merge_like_batch(root, _batch(spark, 1), "b")
    count_merge.merge_like_batch(root, _batch(spark), "c")
    assert _counts(spark, root) == {1: 4, 2: 1, 5: 1, 70: 1}
