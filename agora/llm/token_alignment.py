"""Alignment of the tokens of two tokenizers over the same bytes.

Byte offsets where tokens of both end cut a text into groups. Within a group,
tokens whose byte ranges overlap are linked.

Neither tokenizer has a token that reaches from a visible character over the
space after it, so both can encode a text stretch by stretch, cut before such
spaces. A range of bytes cut out anywhere, even inside a word, is a fragment:
an open prefix up to its first cut, closed groups, and an open suffix after its
last. Two neighbouring fragments join into one: the suffix of the first and the
prefix of the second close, the rest stays. Joining is associative, so ranges of
a very long text are encoded by many tasks and joined as a tree.

How often two ids are linked in the whole corpus is counted in a table. Of its
rows, those that hold at least one link in ``FREQUENT`` are at most ``FREQUENT``
many; they are broadcast, and only links of rarer pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from agora.llm.words import text_chunks
from agora.sources.steps import StepTables

RANGE_BYTES = 64 * 2 ** 10
JOINED_AT_ONCE = 16
FREQUENT = 100_000
KNOWN_STRETCHES = 200_000
# The space between two stretches; it belongs to the second.
_CUT = re.compile(r"(?<=\S) ")
_CLOSED = "faithful boolean, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"
_FRAGMENT = f"row string, part long, prefix string, suffix string, {_CLOSED}"
_ALIGNED = ("row string, id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
            "pairs array<long>, times array<int>")


@dataclass
class Closed:
    """Aligned groups: counts, their text, and linked pairs of ids with how often each occurs.

    ``faithful`` is false when the tokens of either side don't spell the text.
    A pair is its first id times 2^32 plus its second, and may be listed more than once.
    """

    faithful: bool = True
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: str = ""
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))


@dataclass
class Fragment:
    """A byte range: one open text if it has no cut, else its open ends around closed groups."""

    ends: list[str]
    closed: Closed


def link_tokens(a: list[int], a_sizes: list[int], b: list[int], b_sizes: list[int]) -> tuple[list[str], list[int]]:
    """The groups of two token sequences that spell the same bytes, as text, and their linked pairs.

    A group is written ``a1,a2|b1``. Sizes are in bytes and never zero.
    """
    if len(a) == 1 or len(b) == 1:
        return [",".join(map(str, a)) + "|" + ",".join(map(str, b))], [(i << 32) + j for i in a for j in b]
    groups, pairs, i, j = [], [], 0, 0
    from_a, from_b, a_end, b_end = 0, 0, a_sizes[0], b_sizes[0]
    while True:
        pairs.append((a[i] << 32) + b[j])
        ends_a, ends_b = a_end <= b_end, b_end <= a_end
        i, j = i + ends_a, j + ends_b
        if ends_a and ends_b:
            groups.append(",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:j])))
            if i == len(a):
                return groups, pairs
            from_a, from_b = i, j
        a_end += a_sizes[i] if ends_a else 0
        b_end += b_sizes[j] if ends_b else 0


class StretchAligner:
    """Encodes stretches with both tokenizers, aligns them and remembers the result."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies write each byte as one visible character.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        shown = [b for b in range(256) if chr(b) in alphabet]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
        self.a_bytes = {i: bytes(map(byte_of.__getitem__, t)) for t, i in self.a.get_vocab(False).items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for p in [self.b.id_to_piece(i)]]
        self.space = self.b.piece_to_id("▁")
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}

    def learn(self, stretches: set[str]) -> None:
        """Align the stretches not known yet; each stands without the space before it."""
        if len(self.known) > KNOWN_STRETCHES:
            self.known = {s: self.known[s] for s in stretches & self.known.keys()}
        new = list(stretches - self.known.keys())
        in_a = self.a.encode_batch_fast([" " + s for s in new], add_special_tokens=False)
        for stretch, encoding, b in zip(new, in_a, self.b.encode(new, num_threads=1)):
            self.known[stretch] = self._align(" " + stretch, encoding.ids, b or [self.space])

    def _align(self, text: str, a: list[int], b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        """Tokens of each, groups, their text and their pairs; None if the tokens don't spell the text."""
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == text.encode():
            return None
        groups, pairs = link_tokens(a, list(map(len, a_parts)), b, list(map(len, b_parts)))
        return len(a), len(b), len(groups), ";".join(groups), array("q", pairs).tobytes()

    def close(self, stretches: list[str]) -> Closed:
        """The groups of consecutive stretches, all known."""
        counts = Counter(stretches)
        once = [self.known[s] for s in counts]
        if None in once:
            return Closed(faithful=False)
        n_a, n_b, n_groups, _, pairs = zip(*once)
        times = np.fromiter(counts.values(), np.int64, len(counts))
        return Closed(True, int(times @ n_a), int(times @ n_b), int(times @ n_groups),
                      ";".join([self.known[s][3] for s in stretches]), np.frombuffer(b"".join(pairs), np.int64),
                      np.repeat(times, [len(p) // 8 for p in pairs]).astype(np.int32))

    def fragment(self, text: str) -> Fragment:
        """The fragment of one byte range."""
        return self._fragment(_CUT.split(text), lambda inner: [inner])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring byte ranges."""
        seam = _CUT.split(left.ends[-1] + right.ends[0])
        return self._fragment(left.ends[:-1] + seam + right.ends[1:],
                              lambda inner: [left.closed, inner, right.closed])

    def _fragment(self, stretches: list[str], around) -> Fragment:
        inner = stretches[1:-1]
        self.learn(set(inner))
        closed = self.close(inner) if inner else Closed()
        return Fragment([stretches[0], *stretches[1:][-1:]], merge(around(closed)))

    def finish(self, whole: Fragment) -> Closed:
        """The groups of a whole text, whose ends have no neighbours."""
        self.learn(set(whole.ends))
        first, last = self.close(whole.ends[:1]), [self.close(whole.ends[1:])] if whole.ends[1:] else []
        return merge([first, whole.closed, *last])


@lru_cache(maxsize=1)
def stretch_aligner(byte_tokenizer: str, piece_tokenizer: str) -> StretchAligner:
    """One aligner per Python process, as loading both tokenizers takes longer than most tasks."""
    return StretchAligner(byte_tokenizer, piece_tokenizer)


def merge(parts: Iterable[Closed]) -> Closed:
    """Consecutive groups as one value."""
    parts = [p for p in parts if p.n_groups or not p.faithful]
    if len(parts) < 2:
        return parts[0] if parts else Closed()
    pairs, place = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.bincount(place, np.concatenate([p.times for p in parts]), len(pairs)).astype(np.int32)
    return Closed(all(p.faithful for p in parts), sum(p.n_a for p in parts), sum(p.n_b for p in parts),
                  sum(p.n_groups for p in parts), ";".join([p.groups for p in parts if p.n_groups]), pairs, times)


def byte_ranges(text: str, size: int) -> Iterator[str]:
    """The text in ranges of about ``size`` bytes, cut between characters only."""
    data, start = text.encode(), 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[start:end].decode()
        start = end


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays])))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays), kind))


def _aligned_batch(rows: list[str], ids: list[int | None], results: list[Closed]) -> pa.RecordBatch:
    """Finished texts; one whose tokens don't spell it has none."""
    results = [r if r.faithful else Closed() for r in results]
    hashes = [hashlib.sha256(r.groups.encode()).hexdigest() if r.n_groups else "" for r in results]
    columns = [pa.array(rows, pa.string()), pa.array(ids, pa.int64())]
    columns += [pa.array(list(c), pa.int64()) for c in zip(
        *[(r.n_a, r.n_b, r.n_groups, r.n_a + r.n_b - r.n_groups) for r in results])]
    columns += [pa.array(hashes), _lists([r.pairs for r in results], pa.int64()),
                _lists([r.times for r in results], pa.int32())]
    return pa.RecordBatch.from_arrays(
        columns, ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def _fragment_batch(row: str, part: int, f: Fragment) -> dict:
    c = f.closed
    return {"row": row, "part": part, "prefix": f.ends[0], "suffix": f.ends[1] if f.ends[1:] else None,
            "faithful": c.faithful, "n_a": c.n_a, "n_b": c.n_b, "n_groups": c.n_groups, "groups": c.groups,
            "pairs": c.pairs, "times": c.times}


_FRAGMENT_ARROW = pa.schema([
    ("row", pa.string()), ("part", pa.int64()), ("prefix", pa.string()), ("suffix", pa.string()),
    ("faithful", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])


def _fragment_of(r: dict) -> Fragment:
    ends = [r["prefix"]] if r["suffix"] is None else [r["prefix"], r["suffix"]]
    return Fragment(ends, Closed(r["faithful"], r["n_a"], r["n_b"], r["n_groups"], r["groups"],
                                 np.array(r["pairs"], np.int64), np.array(r["times"], np.int32)))


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_col: str = "doc_id",
                    text_col: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per row of ``docs`` with the alignment of its whole text, a space before it.

    ``byte_tokenizer`` is the path of a byte-level tokenizer, ``piece_tokenizer``
    of a sentence-piece model that adds the space itself; all executors can read
    both. Columns: ``row``, unique; ``id``, an integer; ``n_a`` and ``n_b``,
    tokens of each; ``n_groups``; ``n_links``, overlapping tokens; ``groups``,
    the SHA-256 of ``a1,a2|b1;a3|b2`` over all groups; ``pairs`` and ``times``, the
    linked ids and how often each pair occurs. Strings that spell special
    tokens are plain text. A text that is null or empty, or that the tokens of
    either side don't spell, has no tokens: zeros and an empty ``groups``.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = stretch_aligner(byte_tokenizer, piece_tokenizer)
        for batch, texts in text_chunks(batches, "text"):
            split = [_CUT.split(t) if t else [] for t in texts]
            aligner.learn(set().union(*split))
            results = [aligner.close(s) if s else Closed() for s in split]
            yield _aligned_batch([uuid.uuid4().hex for _ in texts], batch.column("id").to_pylist(), results)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                row = uuid.uuid4().hex
                for part, piece in enumerate(byte_ranges(text.as_py(), range_bytes)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row]), pa.array([doc_id], pa.int64()), pa.array([part]), pa.array([piece])],
                        ["row", "id", "part", "piece"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = stretch_aligner(byte_tokenizer, piece_tokenizer)
        for batch in batches:
            for r in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_fragment_batch(r["row"], r["part"], aligner.fragment(r["piece"]))], _FRAGMENT_ARROW)

    def join(table: pa.Table) -> pa.Table:
        aligner = stretch_aligner(byte_tokenizer, piece_tokenizer)
        first, *others = sorted(table.to_pylist(), key=lambda r: r["part"])
        whole = _fragment_of(first)
        for r in others:
            whole = aligner.join(whole, _fragment_of(r))
        return pa.Table.from_pylist([_fragment_batch(first["row"], first["part"] // JOINED_AT_ONCE, whole)],
                                    _FRAGMENT_ARROW)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = stretch_aligner(byte_tokenizer, piece_tokenizer)
        for batch in batches:
            for r in batch.to_pylist():
                yield _aligned_batch([r["row"]], [r["id"]], [aligner.finish(_fragment_of(r))])

    store = StepTables(docs.sparkSession, "token-alignment")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    ranges = store.keep(rows.where(is_long).mapInArrow(cut, "row string, id long, part long, piece string"))
    fragments = ranges.repartition("row", "part").select("row", "part", "piece").mapInArrow(read, _FRAGMENT)
    last = ranges.agg(F.max("part")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / JOINED_AT_ONCE)).applyInArrow(join, _FRAGMENT)
        last //= JOINED_AT_ONCE
    joined = fragments.join(ranges.where("part = 0").select("row", "id"), "row").mapInArrow(finish, _ALIGNED)
    aligned = store.keep(rows.where(~is_long).mapInArrow(align, _ALIGNED).union(joined))
    store.keep_only(aligned)
    return aligned


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents.

    Columns: ``pair``, ``links`` and ``best``, whether no other partner of the
    second id has more.
    """
    totals = (aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
              .agg(F.sum("times").alias("links")).withColumn("b", F.col("pair").bitwiseAND(2 ** 32 - 1)))
    totals = StepTables(aligned.sparkSession, "link-counts").keep(totals)
    most = totals.groupBy("b").agg(F.max("links").alias("most"))
    return totals.join(most, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def score_alignments(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its pairs.

    ``n_best`` counts the links whose pair is the most frequent of its second id
    in all documents, ties included; ``count_sum`` adds up how often the pair of
    each link occurs in all documents.
    """
    counts = StepTables(aligned.sparkSession, "link-scores").keep(link_counts(aligned))
    total = counts.agg(F.sum("links")).first()[0] or 0
    is_frequent = F.col("links") >= total / FREQUENT
    frequent = counts.where(is_frequent)
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    rare_links = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti")
    scored = links.join(F.broadcast(frequent), "pair").unionByName(
        rare_links.join(counts.where(~is_frequent), "pair"))
    sums = scored.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                     F.sum(F.col("times") * F.col("links")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").na.fill(0, ["n_best", "count_sum"])
