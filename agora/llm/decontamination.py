"""Finding short benchmark items inside long documents.

An item is found when at least 80% of its five-word runs occur in a document.
Comparing whole sets by MinHash would fail, as an item is a tiny share of a long
document. So items are partitioned by size, and each partition searches
windows of twice its size, in which an item is always a large share. A window
whose minimum equals an item's minimum under any of the hash functions is a
candidate, and the exact containment of its runs decides.

Documents are read once and never shuffled. Items travel to the executors in
batches of bounded size; more items mean more passes, not a larger broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import mix, shingles, split_words, text_chunks

CONTAINMENT = 0.8
HASHES = 48
BATCH_BYTES = 16_000_000


class ItemIndex(NamedTuple):
    """``runs`` per item, and per size class the sorted minima with their items."""

    ids: list
    runs: list[np.ndarray]
    classes: dict[int, tuple[np.ndarray, np.ndarray]]


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text", item_id_col: str = "item_id",
                           item_text_col: str = "text", containment: float = CONTAINMENT,
                           batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row per document row and item found in it: both ids and ``containment``.

    Case and punctuation don't matter. Null and wordless texts match nothing.
    An item of under five words is found only in a document of the same words.
    Items repeated under one id are reported once per text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).where(
        "text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    batches = max(1, -(-size // batch_bytes))
    doc_type, item_type = (f.schema["id"].dataType.simpleString() for f in (texts, items))
    schema = f"id {doc_type}, item {item_type}, containment double"
    found = []
    for n in range(batches):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(batches)) == n).collect()
        index = spark.sparkContext.broadcast(item_index([r.id for r in rows], [r.text for r in rows]))
        found.append(texts.mapInArrow(_searcher(index, containment, item_type), schema))
    return reduce(DataFrame.union, found).select(
        F.col("id").alias(id_col), F.col("item").alias(item_id_col), "containment")


def _multipliers() -> np.ndarray:
    return (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1))[:, None]


def item_index(ids: list, texts: list[str]) -> ItemIndex:
    """Sort the items into classes of 1, 2, 4, ... runs and index their minima."""
    hashes, offsets, _ = shingles(split_words(texts))
    runs = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
    by_class: dict[int, list[int]] = {}
    for i, own in enumerate(runs):
        if len(own):
            by_class.setdefault(1 << (len(own) - 1).bit_length(), []).append(i)
    classes = {}
    for size, members in by_class.items():
        minima = np.stack([(runs[i] * _multipliers()).min(axis=1) for i in members], axis=1)
        keys = _keys(minima).ravel()
        order = np.argsort(keys)
        classes[size] = keys[order], np.tile(np.array(members), HASHES)[order]
    return ItemIndex(ids, runs, classes)


def _keys(minima: np.ndarray) -> np.ndarray:
    """Minima made distinct by hash function."""
    return minima + np.arange(HASHES, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)


def candidates(hashes: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, int, int]]:
    """(first run, end run, item) of windows that share a minimum with an item."""
    ranks = hashes * _multipliers()
    for size, (keys, members) in sorted(index.classes.items()):
        blocks = np.minimum.reduceat(ranks, np.arange(0, len(hashes), size), axis=1)
        # A window is two neighbouring blocks, so it holds any item of its class whole.
        windows = np.minimum(blocks, np.roll(blocks, -1, axis=1)) if blocks.shape[1] > 1 else blocks
        if windows.shape[1] > 1:
            windows[:, -1] = blocks[:, -1]
        wanted = _keys(windows)
        left = np.searchsorted(keys, wanted)
        hit = keys[np.minimum(left, len(keys) - 1)] == wanted
        pairs = set()
        for row, window in zip(*np.nonzero(hit)):
            at = left[row, window]
            while at < len(keys) and keys[at] == wanted[row, window]:
                pairs.add((int(window), int(members[at])))
                at += 1
        for window, item in pairs:
            yield window * size, min((window + 2) * size, len(hashes)), item


def _searcher(index, containment: float, item_type: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch, texts in text_chunks(batches, "text"):
            hashes, offsets, _ = shingles(split_words(texts))
            if not len(hashes) or not items.classes:
                continue
            pairs = set()
            for start, end, item in candidates(hashes, items):
                first, last = np.searchsorted(offsets, [start, end - 1], side="right") - 1
                pairs.update((text, item) for text in range(first, last + 1))
            rows, found, shares = [], [], []
            for text, item in sorted(pairs):
                own = hashes[offsets[text]:offsets[text + 1]]
                share = float(np.isin(items.runs[item], own).mean()) if len(own) else 0.0
                if share >= containment:
                    rows.append(text)
                    found.append(items.ids[item])
                    shares.append(share)
            ids = batch.column(batch.schema.get_field_index("id")).take(pa.array(rows, pa.int64()))
            kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}.get(item_type)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(found, kind), pa.array(shares, pa.float64())],
                ["id", "item", "containment"])
    return search
