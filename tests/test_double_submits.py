"""Runs of repeated reviews, with ties, long runs and one text sent by most visitors."""

from __future__ import annotations

import datetime

from agora.operators.double_submits import DEFAULT_GAP_US, DOUBLE_SUBMITS_SQL, review_double_submits
from agora.plans import jobs
from agora.sources.schemas import REVIEWS
from tests.compare import assert_same

START = datetime.datetime(2025, 1, 1)


def test_long_runs_and_ties(spark, tmp_path):
    def row(i, seconds, *content):
        return (i, START + datetime.timedelta(seconds=seconds), *content)
    same = ("Ann", 5, None, "good")
    rows = [row(i, 50 * i, *same) for i in range(400)]                                  # one run of hours
    rows += [row(1000 + i, 100_000 + 61 * i, *same) for i in range(300)]                # always a second too late
    rows += [row(2000 - i, 200_000 + i // 3, *same) for i in range(300)]                # ties in time
    rows += [row(3000, 300_000, *same), row(3001, 300_060, *same), row(3002, 300_120.000001, *same)]
    rows += [row(4000, 0, None, 5, "Ann", "x"), row(4001, 1, "Ann", 5, None, "x"), row(4002, 2, None, 5, "Ann", "x"),
             row(4003, 3, "ann", 5, None, "x"), row(4004, 4, None, None, None, None), row(4005, 5, None, None, None, None)]
    rows += rows[::7]
    reviews = spark.createDataFrame(rows, REVIEWS)
    reviews.write.parquet(f"{tmp_path}/reviews.parquet/part")
    sql = DOUBLE_SUBMITS_SQL.format(gap_us=DEFAULT_GAP_US).replace(
        "FROM reviews", f"FROM read_parquet('{tmp_path}/reviews.parquet/part/*.parquet')")
    assert assert_same(review_double_submits(reviews), str(tmp_path / "none"), sql) > 600
    assert review_double_submits(reviews.limit(0)).count() == 0


def test_others_are_written(spark, sf_small):
    listed = jobs.review_double_submits(spark, sf_small)
    folder = listed.inputFiles()[0].rsplit("/", 2)[0]
    kept = spark.read.parquet(f"{folder}/reviews.parquet")
    ids = spark.read.parquet(f"{sf_small}/reviews.parquet").select("review_id").distinct()
    assert kept.count() == kept.select("review_id").distinct().count() == ids.count() - listed.count()
    assert kept.join(listed, "review_id").isEmpty()
