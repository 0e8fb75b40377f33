"""Predict a review's star rating from its text and stated expertise.

A Spark ML pipeline, trained and applied on the executors:

* the review text is tokenised into lower-case words, hashed into a
  fixed-width term vector (no vocabulary pass, so its size does not grow
  with the data) and weighted by inverse document frequency;
* the opening word of the review (its interjection, which carries most of
  the tone) and the stated expertise are folded (trimmed, lower case) and
  one-hot encoded, an unseen or missing value getting its own slot;
* a multinomial logistic regression maps the features to ratings 1 to 5.

Rows are distinct review ids with a rating from 1 to 5 and a text. Reviews
whose id is a multiple of five are held out: the model never sees their
rating, and they are scored by the saved model read back from storage, as a
later scoring job would.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (IDF, HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct review ids with a rating from 1 to 5 and a non-NULL text.

    ``level`` is the folded expertise and ``opening`` the review's first word
    (its opening interjection), both with a placeholder when absent.
    """
    return _with_features(reviews.filter(F.col("rating").between(1, 5)))


def _with_features(reviews: DataFrame) -> DataFrame:
    def folded(col):
        return F.coalesce(F.nullif(F.lower(F.trim(col)), F.lit("")), F.lit("unstated"))

    return (reviews.filter(F.col("review").isNotNull())
            .dropDuplicates(["review_id"])
            .select("review_id", "review", "rating",
                    folded(F.col("expertise")).alias("level"),
                    folded(F.regexp_extract("review", r"^\s*(\w+)", 1)).alias("opening"),
                    (F.col("rating") - 1).cast("double").alias("label")))


def rating_pipeline(num_features: int = 1 << 14, reg_param: float = 0.01,
                    max_iter: int = 60) -> Pipeline:
    words = RegexTokenizer(inputCol="review", outputCol="words", pattern=r"\W+",
                           gaps=True, toLowercase=True)
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    idf_words = IDF(inputCol="tf_words", outputCol="idf_words", minDocFreq=2)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep")
                for c in ("level", "opening")]
    one_hot = OneHotEncoder(inputCols=["level_index", "opening_index"],
                            outputCols=["level_vec", "opening_vec"], handleInvalid="keep")
    features = VectorAssembler(inputCols=["idf_words", "level_vec", "opening_vec"],
                               outputCol="features")
    classifier = LogisticRegression(featuresCol="features", labelCol="label",
                                    family="multinomial", regParam=reg_param,
                                    elasticNetParam=0.0, maxIter=max_iter)
    return Pipeline(stages=[words, tf_words, idf_words, *indexers, one_hot, features,
                            classifier])


def train_rating_model(reviews: DataFrame, model_path: str) -> PipelineModel:
    """Fit the pipeline on the training reviews and save it to ``model_path``."""
    rows = labelled_reviews(reviews)
    training = rows.filter(F.pmod(F.col("review_id"), F.lit(HOLDOUT_MODULUS)) != 0)
    model = rating_pipeline().fit(training)
    model.write().overwrite().save(model_path)
    return model


def score_reviews(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(review_id, predicted_rating, actual) for labelled review rows."""
    return model.transform(rows).select(
        "review_id", (F.col("prediction") + 1).cast("int").alias("predicted_rating"),
        F.col("rating").cast("int").alias("actual"))


def review_rating_model(reviews: DataFrame, model_path: str) -> DataFrame:
    """Train, save, reload and score the held-out reviews."""
    train_rating_model(reviews, model_path)
    model = PipelineModel.load(model_path)
    held_out = labelled_reviews(reviews).filter(
        F.pmod(F.col("review_id"), F.lit(HOLDOUT_MODULUS)) == 0)
    return score_reviews(model, held_out)


def predicted_ratings(reviews: DataFrame, model_path: str) -> DataFrame:
    """Train, save and reload the model, and score every review that has a text.

    ``actual`` is null without a rating from 1 to 5. ``held_out`` marks the rated
    reviews that the model was not trained on, which tell its accuracy.
    """
    train_rating_model(reviews, model_path)
    model = PipelineModel.load(model_path)
    rated = labelled_reviews(reviews)
    unrated = (_with_features(reviews.withColumn("rating", F.lit(None).cast(reviews.schema["rating"].dataType)))
               .join(rated.select("review_id"), "review_id", "left_anti").select(*rated.columns))
    held_out = F.col("actual").isNotNull() & (F.pmod("review_id", F.lit(HOLDOUT_MODULUS)) == 0)
    return score_reviews(model, rated.union(unrated)).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
