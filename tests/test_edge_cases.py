"""Odd inputs of jobs that have no SQL: names that differ in case, blank names, empty streams."""

from __future__ import annotations

import datetime

from agora.operators.lookups import project_entity
from agora.sources.schemas import ALL_SCHEMAS
from agora.streaming.counts import like_count_stream, most_liked_stream
from agora.streaming.reviews import approx_daily_reviewers, review_daily_stream


def test_columns_that_differ_only_in_case(spark):
    df = spark.createDataFrame([("x", 1, "n")], "ID string, id long, name string")
    assert [tuple(r) for r in project_entity(df, "users").collect()] == [(1, "n")]


def test_blank_reviewer_counts_as_a_name(spark, tmp_path):
    day = datetime.datetime(2025, 5, 1, 12)
    rows = [(i, day, name, 5, None, "") for i, name in enumerate(["", "", "Ann", "ann", None])]
    spark.createDataFrame(rows, ALL_SCHEMAS["reviews"]).write.parquet(f"{tmp_path}/reviews.parquet")
    got = approx_daily_reviewers(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert [tuple(r) for r in got] == [(day.date(), 3)]


def test_streams_of_empty_tables_give_empty_results(spark, tmp_path):
    for name in ("reviews", "question_likes", "questions"):
        spark.createDataFrame([], ALL_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    for number, job in enumerate((like_count_stream, most_liked_stream, review_daily_stream, approx_daily_reviewers)):
        assert job(spark, str(tmp_path), f"{tmp_path}/out{number}").count() == 0
