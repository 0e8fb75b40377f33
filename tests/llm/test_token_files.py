"""Token files read back equal the ids of whole texts, encoded one by one."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from agora.llm.token_files import WordEncoder, pack, read_token_files, unpack, write_token_files
from agora.session import scratch_path

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up: odd white space, combining marks, special tokens as text, several scripts.
ODD = ["a  b", " lead", "trail ", "tab\tand\nline ", "café CAFÉ ́x", "don't I'M", "<|endoftext|> x<|endoftext|>y",
       "日本語 の 文", " nbsp em", "ΑΣ ΑΣΑ İstanbul", "😀👍🏽 ok", "\x1c\x00 x", "12 3.5e-7", "x" * 5000]


@given(st.lists(st.integers(0, 2 ** 32 - 1) | st.integers(0, 300)))
def test_packing_round_trip(ranks):
    ranks = np.array(ranks, np.uint32)
    assert unpack(*pack(ranks), len(ranks)).tolist() == ranks.tolist()


@given(st.text(st.sampled_from("aB' \n\t́é1.Σ日<|> ") | st.characters(exclude_categories=["Cs"])))
def test_words_encode_like_whole_texts(text):
    encoder = test_words_encode_like_whole_texts.encoder
    ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
    assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


test_words_encode_like_whole_texts.encoder = WordEncoder(WORDS)


def test_case_and_punctuation_make_no_new_word():
    encoder = WordEncoder(WORDS)
    encoder.encode(["Word, word. WORD"])
    assert encoder.known.keys() == {"word", ",", "."}


def test_odd_letters_and_marks_encode_like_whole_texts():
    encoder = WordEncoder(WORDS)
    # Made up: marks that compose only in lower case, a final sigma, a new capital letter, special tokens as text.
    for text in [*ODD, "J\u030c, j\u030c", "ΑΣ, ΟΔΟΣ.", "x\ua7cb, \ua7cb\u0264", "<|ENDOFTEXT|>, a<|endoftext|>.b", "a_b, _c_.",
                 "we'll, WE'LL l'eau 'tis", "(a), [b]; c²,½", None, ""]:
        ids = np.frombuffer(encoder.encode([text])[0], "<u4").tolist()
        assert ids == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_tokenizers_that_keep_case_and_punctuation_see_whole_words(tmp_path):
    tokenizer = Tokenizer(WordLevel({"?": 0, "Tea,": 1, "tea": 2}, unk_token="?"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    ids = WordEncoder(str(tmp_path / "words.json")).encode(["Tea, tea tea,"])[0]
    assert np.frombuffer(ids, "<u4").tolist() == [1, 2, 0]


def test_files_hold_every_document_in_order(spark, odd_docs, odd_texts, no_docs):
    texts = [(i, t) for i, t in odd_texts.items()] + [(100 + i, t) for i, t in enumerate(ODD)]
    docs = odd_docs.select("doc_id", "text", "id", "n_chars").union(
        spark.createDataFrame([(i, t, 0, 0) for i, t in texts[-len(ODD):]], "doc_id long, text string, id long, n long"))
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    plain = Tokenizer.from_file(WORDS)
    expected = {(i, tuple(plain.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t in rows}
    for file_bytes in (2 ** 26, 9000):
        folder = scratch_path(spark, "token-files-test")
        write_token_files(docs, folder, WORDS, file_bytes=file_bytes)
        got = read_token_files(spark, folder).orderBy("start").collect()
        assert len(got) == len(rows) and [r.doc_id for r in got] == [i for i, _ in rows]
        assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got} == expected
        assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
        assert all(r.n_tokens * 4 == len(r.ids) for r in got)
    folder = scratch_path(spark, "token-files-test")
    write_token_files(no_docs, folder, WORDS)
    assert read_token_files(spark, folder).collect() == []


def test_query_digests_the_files(spark, sf_tiny):
    from agora.llm import queries
    got = {r.doc_id: r for r in queries.document_token_ids(spark, sf_tiny).collect()}
    plain, start = Tokenizer.from_file(WORDS), 0
    for row in spark.read.parquet(f"{sf_tiny}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        digest = got.pop(row.doc_id)
        assert (digest.start, digest.n_tokens, digest.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got
