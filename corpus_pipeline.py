"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, base_dir), works on everything the stage before
kept, and returns the rows for the next one with the columns of ``docs``; the
last adds ``mix_time``, the order of training. Empty tables and null values
pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import decontamination, language_id, mixing, near_duplicates, secret_scan
from agora.sources.steps import StepTables


def keep_clear_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters or in no clear language."""
    return language_id.clear_documents(docs, language_id.train_dictionaries(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies and one row per id; rows without an id all stay."""
    store = StepTables(spark, "near-duplicate-stage")
    classes = store.keep(near_duplicates.near_duplicate_classes(docs))
    # Both lists are written first: short ones then travel to the texts, not the texts to them.
    dropped = store.keep(classes.where(~F.col("kept")).select("doc_id").distinct())
    repeated = store.keep(classes.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count()
                          .where("count > 1").select("doc_id"))
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    leaks = StepTables(spark, "benchmark-stage").keep(
        decontamination.contaminated_documents(docs, items).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and correct the lengths."""
    cleaned = secret_scan.redact_secrets(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents of all sources in proportion to their weights, in training order."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", keep_clear_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", blank_out_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``; each result is written and reread."""
    store = StepTables(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = store.keep(stage(spark, docs, base_dir))
        store.keep_only(docs)
    return STAGES[-1][1](spark, docs, base_dir)
