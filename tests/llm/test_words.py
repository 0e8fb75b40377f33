"""Word hashing, shingles and banded alignment against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np

from agora.llm.words import banded_distance, shingles, split_words, word_similarity

ODD = [None, "", "  ..", "One", "one two THREE four", "É é, ÜBER über\nx_y 12", "a b c d e f a b c d e f",
       "word " * 3000, "x" * 5000, "\U00020001 tail"]


def plain_words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def test_words_match_plain_split():
    words = split_words(ODD)
    seen = {}
    for i, text in enumerate(ODD):
        a, b = words.offsets[i], words.offsets[i + 1]
        expected = plain_words(text)
        assert b - a == len(expected)
        for h, s, e, w in zip(words.hashes[a:b], words.starts[a:b], words.ends[a:b], expected):
            assert text[s:e].lower() == w
            assert seen.setdefault(int(h), w) == w
    assert len(set(seen.values())) == len(seen)


def test_shingles_match_plain_runs():
    hashes, offsets, first = shingles(split_words(ODD), 5)
    seen = {}
    for i, text in enumerate(ODD):
        w = plain_words(text)
        expected = [tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))] if w else []
        got = hashes[offsets[i]:offsets[i + 1]]
        assert len(got) == len(expected)
        for h, run in zip(got, expected):
            assert seen.setdefault(int(h), run) == run


def full_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance_is_exact_within_the_band():
    rng = random.Random(3)
    for _ in range(3000):
        a = [rng.randrange(4) for _ in range(rng.randrange(1, 25))]
        b = list(a) if rng.random() < 0.7 else [rng.randrange(4) for _ in range(rng.randrange(1, 25))]
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randrange(2)] = [rng.randrange(4)] * rng.randrange(2)
        band = rng.randrange(1, 9)
        exact, got = full_distance(a, b), banded_distance(np.array(a), np.array(b, dtype=int), band)
        assert got == exact if exact <= band else got > band, (a, b, band, exact, got)


def test_similarity_bound():
    a = np.arange(100)
    b = a.copy()
    b[:20] = -1
    assert word_similarity(a, b, 0.8) == 0.8
    b[20] = -1
    assert word_similarity(a, b, 0.8) == 0.0
