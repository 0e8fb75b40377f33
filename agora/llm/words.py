"""Hashed words and word shingles of whole batches of texts, in numpy.

A word is a run of letters, digits and combining marks, compared without
regard to case. All texts of a chunk are handled by the same few array
operations, so the cost follows the number of characters, not of documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
CHUNK_BYTES = 200_000  # small arrays stay in cache and reuse their memory
_TABLE_SIZE = 0x20000  # both lower planes; higher code points are ideographs
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``hashes`` of all words; text i owns ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are code-point positions in the word's own text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: whether it belongs to words, and its lower-case form."""
    inside = np.ones(_TABLE_SIZE + 1, dtype=bool)
    lower = np.arange(_TABLE_SIZE + 1, dtype=np.uint64)
    for code in range(_TABLE_SIZE):
        char = chr(code)
        inside[code] = unicodedata.category(char)[0] in "LNM"
        small = char.lower()
        if len(small) == 1:
            lower[code] = ord(small)
    return inside, lower


def split_words(texts: list[str | None]) -> Words:
    """Words of every text; a null text has none."""
    texts = [t or "" for t in texts]
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    begins = np.concatenate(([0], np.cumsum(lengths)))
    inside_table, lower_table = _tables()
    small = np.minimum(codes, _TABLE_SIZE)
    inside = inside_table[small]
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.searchsorted(starts, begins)
    if not len(starts):
        return Words(np.empty(0, np.uint64), offsets, starts, ends)
    chars = np.where(codes < _TABLE_SIZE, lower_table[small], codes)[inside].astype(np.uint64)
    sizes = ends - starts
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    place = np.arange(len(chars)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64))
    hashes = mix(np.add.reduceat(mix(chars + np.uint64(1)) * powers[place], first))
    own = np.repeat(begins[:-1], np.diff(offsets))
    return Words(hashes, offsets, starts - own, ends - own)


def shingles(words: Words, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, the offsets per text, and each run's first word.

    A text of fewer than ``k`` words, but at least one, has one shorter run.
    """
    n = len(words.hashes)
    counts = np.diff(words.offsets)
    index = np.arange(n)
    text_start = np.repeat(words.offsets[:-1], counts)
    text_end = np.repeat(words.offsets[1:], counts)
    value = np.zeros(n, np.uint64)
    padded = np.concatenate((words.hashes, np.zeros(k, np.uint64)))
    for j in range(k):
        part = np.where(index + j < text_end, padded[j:j + n], np.uint64(0))
        value = value * _BASE + part
    valid = (index + k <= text_end) | (index == text_start)
    per_text = np.concatenate(([0], np.cumsum(valid)))
    return mix(value[valid]), per_text[words.offsets], index[valid]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Slices of the batches with about ``limit`` bytes of text each, with their texts.

    A single longer text forms a slice of its own and is never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            yield part, part.column(part.schema.get_field_index(column)).to_pylist()


def shared_words(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the common multiset of two word sequences."""
    va, ca = np.unique(a, return_counts=True)
    vb, cb = np.unique(b, return_counts=True)
    _, ia, ib = np.intersect1d(va, vb, assume_unique=True, return_indices=True)
    return int(np.minimum(ca[ia], cb[ib]).sum())


def banded_distance(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Edit distance of two word sequences if it is at most ``band``, else a value above it.

    Only cells within ``band`` of the diagonal are aligned. A column of the
    band is held as the bits of two integers (steps up and steps down between
    neighbouring cells), so one column costs a few integer operations.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > band:
        return band + 1
    same = np.flatnonzero(a[:len(b)] != b)
    head = int(same[0]) if len(same) else len(b)
    a, b = a[head:], b[head:]
    if not len(b):
        return len(a)
    places: dict[int, int] = {}
    wanted = set(b.tolist())
    for i, word in enumerate(a.tolist()):
        if word in wanted:
            places[word] = places.get(word, 0) | (1 << i)
    width = 2 * band + 1
    full = (1 << width) - 1
    # Bit p of column j stands for row j - band + p; rows above the first one fall.
    down, up = (1 << band) - 1, full ^ ((1 << band) - 1)
    middle, distance = 1 << band, 0
    for j, word in enumerate(b.tolist()):
        match = places.get(word, 0)
        shift = band - j
        match = (match << shift if shift >= 0 else match >> -shift) & full
        reach = match | down
        level = ((((match & up) + up) ^ up) | reach) & full
        right_up = (down | ~(level | up)) & full
        right_down = level & up
        if not level & middle:
            distance += 1
        below = level >> 1
        up = (right_down | ~(right_up | below)) & full
        down = right_up & below
    # From the diagonal's end down to the last row of the longer sequence.
    tail = len(a) - len(b)
    mask = ((1 << tail) - 1) << band
    return distance + (up & mask).bit_count() - (down & mask).bit_count()


def word_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """1 - edit distance / longer length, or 0.0 when that is below ``least``."""
    longer = max(len(a), len(b))
    if not longer:
        return 0.0
    band = int((1 - least) * longer + 1e-9)
    if longer - shared_words(a, b) > band:
        return 0.0
    distance = banded_distance(a, b, max(band, 1))
    return 1 - distance / longer if distance <= band else 0.0
