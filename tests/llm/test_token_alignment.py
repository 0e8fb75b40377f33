"""Token alignment against whole texts encoded at once and linked by comparing all byte ranges."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from agora.llm.token_alignment import StretchAligner, align_documents, byte_ranges, score_alignments

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ALIGNER = StretchAligner(*PATHS)
BYTE_LEVEL = Tokenizer.from_file(PATHS[0])
BYTE_LEVEL.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
# The byte behind each character of the byte-level vocabulary, read off texts that hold every byte of UTF-8.
SPLIT = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
BYTE_OF = {shown: byte for code in [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]
           for shown, byte in zip(SPLIT.pre_tokenize_str(chr(code))[0][0], chr(code).encode())}
TEXTS = st.text(st.sampled_from("ab'sT.1 \n\t  é日<|>😀") | st.characters(exclude_categories=["Cs"]), max_size=60)


def byte_spans(parts):
    ends = [0]
    for p in parts:
        ends.append(ends[-1] + len(p))
    return list(zip(ends, ends[1:]))


def plain_alignment(text):
    """(ids of A, ids of B, groups as text, linked pairs) of a whole text; None if the tokens don't spell it."""
    a = BYTE_LEVEL.encode(" " + text, add_special_tokens=False).ids
    b = PIECES.encode(text)
    a_parts = [bytes(BYTE_OF[c] for c in BYTE_LEVEL.id_to_token(i)) for i in a]
    names = [PIECES.id_to_piece(i) for i in b]
    b_parts = [bytes.fromhex(n[3:5]) if PIECES.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
        return None
    spans_a, spans_b = byte_spans(a_parts), byte_spans(b_parts)
    both = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
    groups = [",".join(str(i) for i, (_, e) in zip(a, spans_a) if low < e <= high) + "|"
              + ",".join(str(i) for i, (_, e) in zip(b, spans_b) if low < e <= high)
              for low, high in zip([0, *both], both)]
    pairs = [(i, j) for i, (s, e) in zip(a, spans_a) for j, (t, f) in zip(b, spans_b) if s < f and t < e]
    return a, b, groups, pairs


@given(TEXTS, st.integers(1, 40))
def test_ranges_cut_anywhere_join_to_the_whole_text(text, size):
    expected = plain_alignment(text)
    if not text:
        return
    fragments = [ALIGNER.fragment(r) for r in byte_ranges(text, size)]
    from_left = fragments[0]
    for f in fragments[1:]:
        from_left = ALIGNER.join(from_left, f)
    from_right = fragments[-1]
    for f in fragments[-2::-1]:
        from_right = ALIGNER.join(f, from_right)
    for whole in map(ALIGNER.finish, (from_left, from_right)):
        assert whole.faithful == (expected is not None)
        if expected:
            a, b, groups, pairs = expected
            assert (whole.n_a, whole.n_b, whole.n_groups, whole.groups) == (len(a), len(b), len(groups), ";".join(groups))
            linked = [divmod(p, 2 ** 32) for p, n in zip(whole.pairs.tolist(), whole.times.tolist()) for _ in range(n)]
            assert Counter(linked) == Counter(pairs)


@pytest.mark.parametrize("range_bytes", [2 ** 16, 700])
def test_documents_match_brute_force(spark, odd_docs, odd_texts, no_docs, range_bytes):
    extra = ["<|endoftext|> <s> x", "a▁b", "trail  ", "  lead", " ", "\u0000 �", "x\n  y \n z", "ends\n"]
    docs = odd_docs.where("coalesce(length(text), 0) < 5000").select("doc_id", "text", "id", "n_chars").union(
        spark.createDataFrame([(100 + i, t, 0, 0) for i, t in enumerate(extra)], "doc_id long, text string, a long, b long"))
    rows = [(r.doc_id, r.text, plain_alignment(r.text or "")) for r in docs.collect()]
    links = Counter(p for _, _, found in rows if found for p in found[3])
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    expected = []
    for doc_id, _, found in rows:
        a, b, groups, pairs = found or ([], [], [], [])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append((doc_id, len(a), len(b), len(groups), len(pairs), sum(links[p] == most[p[1]] for p in pairs),
                         sum(links[p] for p in pairs), digest))
    got = [(r.id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups)
           for r in score_alignments(align_documents(docs, *PATHS, range_bytes=range_bytes)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert score_alignments(align_documents(no_docs, *PATHS)).collect() == []


def test_long_documents_do_not_depend_on_the_ranges(spark, odd_docs):
    long_docs = odd_docs.where("length(text) > 50000")
    results = [{r.id: (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in
                score_alignments(align_documents(long_docs, *PATHS, range_bytes=size)).collect()}
               for size in (2 ** 30, 2 ** 12)]
    assert len(results[0]) == 2 and results[0] == results[1]
