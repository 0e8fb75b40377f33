"""Ready-to-run corpus jobs over a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import (centroid_clusters, decontamination, embedding_duplicates, host_reputation, html_extraction,
                       language_id, licenses, mixing, near_duplicates, secret_scan, token_alignment,
                       token_files)
from agora.session import scratch_path

# Editorial decisions on sites: verdict and host/path. The longest rule that fits a page decides.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the lowest id of its group of near copies."""
    return near_duplicates.near_duplicate_classes(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 1, 2, 3 takes from each document."""
    return mixing.mixing_plan(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.contaminated_documents(
        _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its number of links and its group within its label."""
    return embedding_duplicates.link_embeddings(_table(spark, base_dir, "embeddings"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with the rule and verdict on its address.

    A page's path ends in the number of the document it shows, so the labels of
    documents are the outcomes of pages: bad if toxic or of low quality.
    """
    pages = _table(spark, base_dir, "pages")
    labels = _table(spark, base_dir, "labels").select(
        F.col("doc_id").alias("number"), F.greatest(1 - F.col("quality"), "toxic").alias("bad"))
    shown = pages.select(
        host_reputation.url_host("url").alias("host"),
        F.regexp_extract(host_reputation.url_path("url"), r"/(\d{1,18})(?:\.html)?/?$", 1)
        .try_cast("long").alias("number"))
    outcomes = shown.join(labels, "number").select("host", "bad")
    return host_reputation.judge_pages(pages, outcomes, SITE_RULES)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with counts, a hash and the spans of the secrets in its text."""
    return secret_scan.secret_digest(secret_scan.scan_secrets(_table(spark, base_dir, "documents")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that are, or carry a notice of, a known licence."""
    return licenses.license_matches(_table(spark, base_dir, "documents"), licenses.known_digests(spark))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = _table(spark, base_dir, "documents")
    dictionaries = language_id.train_dictionaries(docs.where(~held_out()))
    return (language_id.identify_language(docs, dictionaries)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "clear"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page and its length."""
    return html_extraction.extract_main_text(_table(spark, base_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding of 64 components with its cluster, of eight."""
    return centroid_clusters.cluster_embeddings(_table(spark, base_dir, "embeddings"))


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in token files written for the corpus, with a checksum of its ids."""
    folder = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), folder,
                                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(
        _table(spark, base_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
        os.path.join(folder, "piece_bpe_32k.model"))
    return token_alignment.score_alignments(aligned).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
