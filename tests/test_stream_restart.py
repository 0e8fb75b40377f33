"""Streams resume from their checkpoint: new files are taken once, old ones never again."""

from __future__ import annotations

import os

from agora.session import scratch_path
from agora.sources.forum import read_table
from agora.streaming import counts, reviews
from agora.streaming.notifications import FOLLOW_NOTIFICATIONS_SQL, follow_notifications
from tests.compare import assert_same


def _split_copy(spark, sf_dir, table, base):
    """Write a table as a folder of part files in two arrivals; return a function
    that lands the second arrival."""
    rows = read_table(spark, sf_dir, table)
    key = "review_id" if table == "reviews" else "id"
    first = rows.filter(f"pmod({key}, 3) <> 0")
    second = rows.filter(f"pmod({key}, 3) = 0")
    target = os.path.join(base, f"{table}.parquet")
    first.write.parquet(target)
    return lambda: second.write.mode("append").parquet(target)


def test_card_stream_restart_appends_each_card_once(spark, sf_small):
    base = scratch_path(spark, "stream-src").removeprefix("file:")
    out = scratch_path(spark, "stream-out")
    arrive = _split_copy(spark, sf_small, "reviews", base)
    first = reviews.review_card_stream(spark, base, out).count()
    arrive()
    cards = reviews.review_card_stream(spark, base, out)
    total = read_table(spark, sf_small, "reviews").count()
    assert 0 < first < total
    assert cards.count() == total
    again = reviews.review_card_stream(spark, base, out)
    assert again.count() == total


def test_like_count_stream_restart_counts_once(spark, sf_small):
    base = scratch_path(spark, "stream-src").removeprefix("file:")
    out = scratch_path(spark, "stream-out")
    arrive = _split_copy(spark, sf_small, "question_likes", base)
    counts.like_count_stream(spark, base, out).count()
    arrive()
    counts.like_count_stream(spark, base, out)
    result = counts.like_count_stream(spark, base, out)
    assert_same(result, sf_small, counts.LIKE_COUNT_SQL)


def test_notifications_count_each_follow_and_reply_once(spark, sf_small):
    base = scratch_path(spark, "stream-src").removeprefix("file:")
    out = scratch_path(spark, "stream-out")
    arrivals = [_split_copy(spark, sf_small, t, base) for t in ("question_follows", "replies")]
    for arrive in arrivals:
        follow_notifications(spark, base, out)
        arrive()
    follow_notifications(spark, base, out, max_files_per_trigger=1)
    assert_same(follow_notifications(spark, base, out), sf_small, FOLLOW_NOTIFICATIONS_SQL)
