"""Preparing text corpora for language-model training.

Deduplication, decontamination, filtering, extraction and mixing of documents,
pages and embeddings. Every operator takes DataFrames; ``queries`` has the
ready-to-run jobs over a folder of Parquet tables.
"""
