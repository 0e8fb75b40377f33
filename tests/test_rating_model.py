"""Rating model: held-out accuracy well above always guessing the commonest rating."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from agora.operators import rating_model
from agora.plans import jobs
from agora.session import local_path, scratch_path
from agora.sources.forum import read_table


def test_held_out_accuracy_and_saved_model(spark, sf_small):
    reviews = read_table(spark, sf_small, "reviews")
    path = scratch_path(spark, "rating-model-test")
    scored = rating_model.review_rating_model(reviews, path)
    assert scored.columns == ["review_id", "predicted_rating", "actual"]
    rows = scored.collect()
    held_out = rating_model.labelled_reviews(reviews).filter(F.pmod("review_id", F.lit(5)) == 0)
    assert len(rows) == held_out.count() > 0
    assert len({r.review_id for r in rows}) == len(rows)
    assert all(1 <= r.predicted_rating <= 5 for r in rows)
    accuracy = sum(r.predicted_rating == r.actual for r in rows) / len(rows)
    training = rating_model.labelled_reviews(reviews).filter(F.pmod("review_id", F.lit(5)) != 0)
    top = training.groupBy("rating").count().orderBy(F.desc("count")).first()["count"]
    assert accuracy >= top / training.count() + 0.15
    assert os.path.isdir(local_path(path))
    reloaded = PipelineModel.load(path)
    again = rating_model.score_reviews(reloaded, held_out).collect()
    assert sorted(rows) == sorted(again)


def test_odd_rows_are_scored_or_skipped(spark):
    # Made-up reviews for the test: missing text, out-of-range ratings, a copy.
    rows = [(i, None, f"r{i}", (i % 5) + 1, "Chef" if i % 2 else None,
             ("Glorvin! lovely" if i % 3 else "Dulbrak! awful") + f" w{i % 7}")
            for i in range(1, 60)]
    rows += [(60, None, "x", None, "Chef", "no rating"), (61, None, "y", 9, None, "bad"),
             (62, None, "z", 3, " ", None), (59, None, "r59", 5, "Chef", "Glorvin! lovely w3")]
    schema = "review_id bigint, submitted_at timestamp_ntz, name string, rating int, " \
             "expertise string, review string"
    reviews = spark.createDataFrame(rows, schema)
    scored = rating_model.review_rating_model(reviews, scratch_path(spark, "rating-odd"))
    ids = sorted(r.review_id for r in scored.collect())
    assert ids == [i for i in range(1, 60) if i % 5 == 0]


def test_every_review_with_a_text_is_scored(spark, sf_tiny):
    reviews = read_table(spark, sf_tiny, "reviews")
    scored = {r.review_id: r for r in rating_model.predicted_ratings(
        reviews, scratch_path(spark, "rating-all")).collect()}
    with_text = {r.review_id for r in reviews.where("review IS NOT NULL").select("review_id").collect()}
    rated = {r.review_id for r in rating_model.labelled_reviews(reviews).collect()}
    assert set(scored) == with_text
    assert {i for i, r in scored.items() if r.actual is not None} == rated
    assert {i for i, r in scored.items() if r.held_out} == {i for i in rated if i % 5 == 0}


def test_job_returns_held_out_reviews_only(spark, sf_tiny):
    scored = jobs.review_rating_model(spark, sf_tiny)
    rated = rating_model.labelled_reviews(read_table(spark, sf_tiny, "reviews"))
    assert scored.columns == ["review_id", "predicted_rating", "actual"]
    assert ({r.review_id for r in scored.collect()}
            == {r.review_id for r in rated.collect() if r.review_id % 5 == 0})
