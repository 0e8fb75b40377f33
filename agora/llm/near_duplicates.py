"""Near-duplicate documents by order-sensitive MinHash and banded alignment.

1. Exact copies are folded to one text each.
2. Every text gets ``sketches`` order MinHashes. Each ranks the text's
   five-word runs, labelled with their occurrence number, in a random order of
   its own, takes the lowest ones and hashes them in text order, so both the
   words and their sequence must agree. Three nested sizes (2, 4 and 8 runs)
   are kept.
3. Per sketch, texts are range-sorted by the nested hashes. Texts that agree on
   two runs are candidates for their neighbour in that order, and the more runs
   two texts share the closer they sort. The number of candidates is linear in
   the number of texts however large a group is, and no group meets in one task.
4. A candidate pair is linked if a banded word alignment finds a similarity of
   ``similarity`` or more. The first sketches link most members of a group, so
   later sketches only align pairs that are still in different groups.
5. Where texts that agree on two runs are still in different groups, every such
   pair is compared: counts of words rule out pairs exactly, and the others are
   aligned unless a link has joined their groups by then. Many texts meet in
   blocks, so no task gets all of them.
6. Linked texts form classes (connected components).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.neighbours import neighbour_pairs
from agora.llm.words import mix, shingles, split_words, text_chunks, word_similarity
from agora.operators.components import connected_components
from agora.sources.steps import StepTables

SIMILARITY = 0.8
SKETCHES = 16
FIRST_SKETCHES = 2
NESTED = (2, 4, 8)
BLOCK = 500  # texts compared with one another by one task at a time
BINS = 256


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY, sketches: int = SKETCHES) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` and ``kept``.

    ``class_id`` is the lowest id among all documents linked to it, directly
    or through others, and ``kept`` marks that document. Rows repeated under
    one id are one document. Texts that are null or hold no word match
    nothing: each is a class of its own. A null id is kept, with a null class.
    Texts under five words match only texts of the same words.
    """
    store = StepTables(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    drawn = store.keep(docs.selectExpr("id", "text", "xxhash64(text) AS h1", "xxhash64(7, text) AS h2").mapInArrow(
        _sketcher(sketches), "id long, h1 long, h2 long, runs array<struct<two: long, more: long>>"))
    distinct = store.keep(drawn.where("id IS NOT NULL AND runs IS NOT NULL").groupBy("h1", "h2").agg(
        F.min("id").alias("id"), F.first("runs").alias("runs")))
    runs = distinct.select("id", F.posexplode("runs").alias("sketch", "run")).select(
        "sketch", F.col("run.two"), F.col("run.more"), "id")
    near = neighbour_pairs(store, runs, ["sketch", "two"], ["more", "id"])
    pairs = store.keep(near.select(F.col("sketch_1").alias("sketch"),
                                   F.least("id_1", "id_2").alias("a"),
                                   F.greatest("id_1", "id_2").alias("b")).where("a <> b"))

    # Written first, so that its real size decides whether the texts must be shuffled to meet it.
    wanted = store.keep(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    words = store.keep(docs.where("text IS NOT NULL").join(wanted, "id", "left_semi")
                       .mapInArrow(_hashed_words, "id long, words binary").dropDuplicates(["id"]))
    early = pairs.where(F.col("sketch") < FIRST_SKETCHES).select("a", "b").distinct()
    links = store.keep(_aligned(early, words, similarity))
    groups = connected_components(links, "a", "b").select("node", "component")
    late = (pairs.where(F.col("sketch") >= FIRST_SKETCHES).select("a", "b").distinct()
            .join(groups.select(F.col("node").alias("a"), F.col("component").alias("ca")), "a", "left")
            .join(groups.select(F.col("node").alias("b"), F.col("component").alias("cb")), "b", "left")
            .select("a", "b", F.coalesce("ca", "a").alias("ga"), F.coalesce("cb", "b").alias("gb")).where("ga <> gb"))
    late = store.keep(late)
    groups = _merged(store, groups, late.join(_aligned(late.select("a", "b"), words, similarity), ["a", "b"]))
    groups = _merged(store, groups, _missing_links(store, runs, groups, words, similarity))

    classes = store.keep(distinct.select("h1", "h2", F.col("id").alias("node")).join(groups, "node", "left")
                         .select("h1", "h2", F.coalesce("component", "node").alias("class_id")))
    store.keep_only(drawn, classes)
    # Texts without words have no run and stay out of the join by a null hash.
    return (drawn.select("id", F.when(F.col("runs").isNotNull(), F.col("h1")).alias("h1"), "h2")
            .join(classes, ["h1", "h2"], "left")
            .select(F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id"))
                    .alias("class_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("class_id"), F.lit(True))))


def _merged(store: StepTables, groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after those linked as ``ga`` and ``gb`` became one; a text without a group is its own."""
    merged = connected_components(links, "ga", "gb").withColumnRenamed("component", "merged")
    every = groups.union(merged.select("node", "node")).dropDuplicates(["node"])
    return store.keep(every.join(merged.withColumnRenamed("node", "component"), "component", "left")
                      .select("node", F.coalesce("merged", "component").alias("component")))


def _missing_links(store: StepTables, runs: DataFrame, groups: DataFrame, words: DataFrame,
                   similarity: float) -> DataFrame:
    """Links ``ga``, ``gb`` between groups, from all pairs of texts that share a sketch."""
    key = ["sketch", "two"]
    members = store.keep(runs.join(groups.withColumnRenamed("node", "id"), "id", "left")
                         .select(*key, "id", F.coalesce("component", "id").alias("component")))
    mixed = (members.groupBy(*key).agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                       F.max("component").alias("high"))
             .where("low < high").select(*key, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    # Each block of a sketch's texts meets itself and every other block once.
    meetings = (members.join(mixed, key).withColumn("own", F.expr("CAST(pmod(xxhash64(id), blocks) AS int)"))
                .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
                .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")))
    return store.keep(meetings.join(words, "id").groupBy(*key, "first", "second").applyInArrow(
        lambda table: _links_between(table, similarity), "ga long, gb long"))


def _links_between(table: pa.Table, similarity: float) -> pa.Table:
    """Links that join the groups of one or two blocks as far as any of their pairs does."""
    words = [np.frombuffer(w, np.uint32) for w in table["words"].to_pylist()]
    size = np.array([len(w) for w in words])
    order = np.argsort(size, kind="stable")
    size, words = size[order], [words[i] for i in order]
    component, own = (table[c].to_numpy()[order] for c in ("component", "own"))
    within = table["first"][0].as_py() == table["second"][0].as_py()
    counts = np.stack([np.bincount(w % BINS, minlength=BINS) for w in words]).astype(np.uint32)
    # The longer text of a pair must have so many words in common with the other.
    least = size - (size * (1 - similarity) + 1e-9).astype(np.int64)
    joined, links = component.copy(), []
    for i in range(len(words) - 1):
        later = np.arange(i + 1, max(np.searchsorted(least, size[i], side="right"), i + 1))
        later = later[(joined[later] != joined[i]) & (within | (own[later] != own[i]))]
        later = later[np.minimum(counts[later], counts[i]).sum(axis=1) >= least[later]]
        for j in later:
            if joined[j] != joined[i] and word_similarity(words[i], words[j], similarity):
                links.append((component[i], component[j]))
                joined[joined == joined[j]] = joined[i]
    ga, gb = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"ga": ga, "gb": gb})


def _sketcher(sketches: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, sketches + 1, dtype=np.uint64))[:, None]
        run_type = pa.struct([("two", pa.int64()), ("more", pa.int64())])
        for batch, texts in text_chunks(batches, "text"):
            hashes, offsets, _ = shingles(split_words(texts))
            labelled = _label_occurrences(hashes, offsets)
            drawn = [_order_minhashes(labelled[a:b], salts) for a, b in zip(offsets, offsets[1:]) if a < b]
            nested = np.concatenate(drawn) if drawn else np.empty((0, 2), np.int64)
            empty = np.diff(offsets) == 0
            ends = np.concatenate(([0], np.cumsum(np.where(empty, 0, sketches)))).astype(np.int32)
            runs = pa.ListArray.from_arrays(
                pa.array(ends), pa.StructArray.from_arrays([nested[:, 0], nested[:, 1]], fields=list(run_type)),
                mask=pa.array(empty))
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(c)) for c in ("id", "h1", "h2")] + [runs],
                ["id", "h1", "h2", "runs"])
    return sketch


def _label_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes in which the n-th occurrence of a run differs from the others of its text."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    key = hashes ^ mix(text)
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else ranked
    place = np.arange(len(ranked))
    count = np.empty(len(ranked), np.uint64)
    count[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(count > 0, mix(hashes + count), hashes)


def _order_minhashes(runs: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Per salt, a hash of the 2 lowest runs and one of the 4 and 8 lowest, each set in text order."""
    ranks = (runs[None, :] ^ salts) * np.uint64(0x9E3779B97F4A7C15)
    ranks ^= ranks >> np.uint64(32)
    most = min(NESTED[-1], len(runs))
    low = (np.argpartition(ranks, most - 1, axis=1)[:, :most] if most < len(runs)
           else np.tile(np.arange(most), (len(salts), 1)))
    low = np.take_along_axis(low, np.argsort(np.take_along_axis(ranks, low, 1), axis=1), 1)
    parts = []
    for size in NESTED:
        in_order = runs[np.sort(low[:, :size], axis=1)]
        value = np.zeros(len(salts), np.uint64)
        for j in range(in_order.shape[1]):
            value = mix(value * np.uint64(31) + in_order[:, j])
        parts.append(value)
    half = np.uint64(32)
    more = (parts[1] >> half << half) | (parts[2] >> half)
    return np.stack([parts[0], more], axis=1).view(np.int64)


def _hashed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_chunks(batches, "text"):
        words = split_words(texts)
        short = words.hashes.astype(np.uint32)
        out = [short[a:b].tobytes() for a, b in zip(words.offsets, words.offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index("id")), pa.array(out, pa.binary())],
            ["id", "words"])


def _aligned(pairs: DataFrame, words: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose word alignment reaches ``similarity``."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [word_similarity(np.frombuffer(x.as_py(), np.uint32),
                                    np.frombuffer(y.as_py(), np.uint32), similarity) > 0
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = (pairs.join(words.select(F.col("id").alias("a"), F.col("words").alias("wa")), "a")
             .join(words.select(F.col("id").alias("b"), F.col("words").alias("wb")), "b"))
    return sides.select("a", "b", "wa", "wb").mapInArrow(align, "a long, b long")
