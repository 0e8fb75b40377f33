"""Token ids of a corpus in compact binary files, and back.

Ids are replaced by their rank of frequency, so that common ones are small
numbers, and each rank takes as many whole bytes as it needs, one to four. How
many is kept apart from the numbers: control bytes hold it for four ranks each.
A reader looks the lengths of a control byte up in a table and gathers all
numbers of a document at once, without a loop over tokens.

A folder holds ``tokens``, the files, and ``ids``, the id of each rank. Every
file is a row of records in ascending order of document ids, and no file
overlaps another in ids. One record:

    document id (8 bytes), 1 if it has an id else 0 (1), number of tokens (8),
    length of the numbers (8), control bytes, numbers, a line feed (1)

All integers are little-endian. Files are written and read by Spark, on any
file system it knows.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from agora.llm.words import text_chunks
from agora.sources.steps import StepTables

END_ID = 1
# A task that reads a file holds a few copies of it.
FILE_BYTES = 16 * 2 ** 20
KNOWN_WORDS = 200_000
# Tokenizers with these settings fold texts and then cut them between any letter or digit and a mark after it.
_FOLDS = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_CUTS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "behavior": "Removed", "invert": True,
     "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
# A mark right after a letter or digit.
_MARK = re.compile(r"[^\w ](?<=[^\W_].)", re.DOTALL)
_HEADER = "<qBQQ"
# The lengths, from 1 to 4 bytes, of the four numbers that each control byte stands for.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words met before.

    Right for tokenizers that drop white space, as no token of theirs reaches
    from one word into the next. For those that also fold case and cut off
    punctuation, "Word," and "word" are one word to remember.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        settings = json.loads(self.tokenizer.to_str())
        self.added = [t["content"].lower() for t in settings["added_tokens"]]
        self.folds = (settings["normalizer"], settings["pre_tokenizer"]) == (_FOLDS, _CUTS) and not any(
            t.isalpha() for t in self.added)
        # The same model for words that need neither folding nor cutting, which take longer than the model itself.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def words(self, text: str) -> list[str]:
        """Parts of a text whose ids, one after the other, are those of the text."""
        text = text.replace("\n", " ")
        if self.folds:
            # Unlike lower(), the tokenizer has one small sigma only.
            folded = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            if (unicodedata.is_normalized("NFC", folded) and not any(t in folded for t in self.added)
                    and (folded.isprintable() or "Cn" not in map(unicodedata.category, set(folded)))):
                return _MARK.sub(r" \g<0>", folded).split(" ")
        return text.split(" ")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.words(t or "") for t in texts]
        words = set().union(*split)
        if len(self.known) > KNOWN_WORDS:
            self.known = {w: self.known[w] for w in words & self.known.keys()}
        new = {w for w in words if w not in self.known}
        plain = {w for w in new if self.folds and w.isalpha() and w.islower() and unicodedata.is_normalized("NFC", w)}
        for tokenizer, part in ((self.plain, list(plain)), (self.tokenizer, list(new - plain))):
            for word, encoding in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = array("I", encoding.ids).tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python process, so that its tasks share the words met before."""
    return WordEncoder(path)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, numbers) of a sequence of ranks below 2^32."""
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.pad(more, (0, -len(more) % 4)).reshape(-1, 4)
    control = (fours << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    parts = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.tobytes(), parts[np.arange(4) <= more[:, None]].tobytes()


def unpack(control: bytes, numbers: bytes, count: int) -> np.ndarray:
    """The ranks that ``pack`` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    parts = np.zeros((count, 4), np.uint8)
    parts[np.arange(4) < lengths[:, None]] = np.frombuffer(numbers, np.uint8)
    return parts.view("<u4").ravel()


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``ids``, the token ids of the whole text and ``end_id`` in 32 bits each."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch, texts in text_chunks(batches, "text"):
            ids = pa.array([i + end for i in encoder.encode(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "id long, ids binary")


def ids_by_frequency(tokens: DataFrame) -> list[int]:
    """All ids that occur, most frequent first; at most the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text", file_bytes: int = FILE_BYTES) -> None:
    """Write the token ids of every text, ``end_id`` after each, to a new ``folder``.

    ``tokenizer`` is the path of a tokenizer that drops white space, readable
    on every executor. Ids of documents are integers; repeated ones follow each
    other and rows without one come first. A null text holds ``end_id`` only.
    """
    spark = docs.sparkSession
    store = StepTables(spark, "token-records")
    tokens = store.keep(encode_documents(docs, tokenizer, end_id, id_col, text_col))
    ids = ids_by_frequency(tokens)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.zeros(max(ids, default=0) + 1, np.uint32)
        rank[ids] = np.arange(len(ids))
        for batch in batches:
            records = []
            for doc_id, tokens in zip(batch.column("id").to_pylist(), batch.column("ids")):
                ranks = rank[np.frombuffer(tokens.as_buffer(), "<u4")]
                control, numbers = pack(ranks)
                header = struct.pack(_HEADER, doc_id or 0, doc_id is not None, len(ranks), len(numbers))
                records.append(header + control + numbers)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(records, pa.binary())], ["id", "record"])

    records = store.keep(tokens.mapInArrow(shorten, "id long, record binary"))
    store.keep_only(records)
    size = records.agg(F.sum(F.octet_length("record"))).first()[0] or 0
    (records.repartitionByRange(size // file_bytes + 1, "id").sortWithinPartitions("id", "record")
     .select(F.col("record").cast("string")).write.text(f"{folder}/tokens", lineSep="\n"))
    spark.createDataFrame(list(enumerate(ids)), "rank int, id long").coalesce(1).write.parquet(f"{folder}/ids")
    store.keep_only()


def _records(content: memoryview) -> Iterator[tuple[int | None, int, memoryview, memoryview]]:
    """(document id, number of tokens, control bytes, numbers) of every record of a file."""
    at = 0
    while at < len(content):
        doc_id, has_id, count, size = struct.unpack_from(_HEADER, content, at)
        at += struct.calcsize(_HEADER)
        middle = at + (count + 3) // 4
        yield doc_id if has_id else None, count, content[at:middle], content[middle:middle + size]
        at = middle + size + 1


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that ``write_token_files`` made.

    Columns: ``doc_id``; ``start``, the number of token ids of all documents
    before it; ``n_tokens``; and ``ids``, as little-endian unsigned 32-bit
    integers (``numpy.frombuffer(ids, "<u4")``).
    """
    ranked = np.array([r.id for r in spark.read.parquet(f"{folder}/ids").orderBy("rank").collect()], "<u4")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                counts = [(doc_id, n) for doc_id, n, _, _ in _records(memoryview(content.as_buffer()))]
                if counts:
                    yield pa.RecordBatch.from_pylist(
                        [{"path": path, "first": counts[0][0], "last": counts[-1][0], "n": sum(n for _, n in counts)}],
                        pa.schema({"path": pa.string(), "first": pa.int64(), "last": pa.int64(), "n": pa.int64()}))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                before, rows = 0, []
                for doc_id, count, control, numbers in _records(memoryview(content.as_buffer())):
                    rows.append((doc_id, before, count, ranked[unpack(control, numbers, count)].tobytes()))
                    before += count
                    if len(rows) == 1000 or count > 1_000_000:
                        yield _decoded(path, rows)
                        rows = []
                yield _decoded(path, rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/tokens").select(
        "path", "content")
    # One short row per file, so a window over all of them stays small.
    earlier = Window.orderBy(F.asc_nulls_first("first"), F.asc_nulls_first("last")).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = StepTables(spark, "token-file-starts").keep(
        files.mapInArrow(measure, "path string, first long, last long, n long")
        .select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start")))
    rows = files.mapInArrow(decode, "path string, doc_id long, before long, n_tokens long, ids binary")
    return rows.join(starts, "path").select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids")


def _decoded(path: str, rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, before, counts, ids = zip(*rows) if rows else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array([path] * len(rows), pa.string()), pa.array(doc_ids, pa.int64()), pa.array(before, pa.int64()),
         pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], ["path", "doc_id", "before", "n_tokens", "ids"])
