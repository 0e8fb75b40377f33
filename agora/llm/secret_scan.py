"""Finding secrets in texts: known formats, and strings that nothing around them predicts.

Three formats are always reported: assignments to a password-like name, cloud
access keys and long hexadecimal strings. Beyond them, a string that stands
shortly after a sensitive word is measured by compression: zstandard, primed
with common identifiers and the text around the string, is asked how many more
bytes the string costs. Names and words occur nearby or in the dictionary and
cost little; a random key costs most of its length and is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import text_chunks

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
ASSIGNMENT_NAMES = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "novel")

# A word starts after anything but a letter, or at a change of case as in dbClientSecret.
_SENSITIVE_WORD = (
    r"(?-i:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
    r"(?:api|access|auth\w*|bearer|client|credentials?|encryption|license|master|passphrase|private"
    r"|pwd|secret|session|shared|sign\w*|ssh|token)")
SENSITIVE_NAME = re.compile(_SENSITIVE_WORD, re.IGNORECASE | re.ASCII)
SENSITIVE_PHRASE = re.compile(
    _SENSITIVE_WORD + r"[ _-]?(?:key|id|code|token|secret)?\b[\"']?[ \t]*(?:is|[:=>]+)?[ \t]*[\"']?\Z",
    re.IGNORECASE | re.ASCII)
NAME_CHARS = ascii_letters + digits + "_-"
SEPARATED = re.compile(r"(?:[:=>]|\bis)[ \t]*[\"']?\Z", re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Names and words that stand near credentials without being any.
IDENTIFIERS = (
    "authorization bearer token access_token refresh_token client_id client_secret api_key apikey "
    "private_key public_key secret_key session_id signature credential credentials username password "
    "passphrase certificate encryption license_key example placeholder changeme your_api_key_here "
    "function return import export default const string config settings environment development "
    "production staging localhost application/json content-type multipart/form-data utf-8 http:// "
    "https:// .example.com www. /usr/local/bin /home/user abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 ffffffffffffffff xxxxxxxxxxxxxxxx "
    "BEGIN RSA PRIVATE KEY END RSA PRIVATE KEY ssh-rsa ").encode()
CONTEXT_CHARS = 2000
MIN_NEW_SHARE = 0.85


class Span(NamedTuple):
    """Code-point positions in the text, end exclusive."""

    start: int
    kind: str
    end: int


def novelty(candidate: str, before: str, after: str) -> float:
    """Bytes that ``candidate`` adds to the compressed size, per byte, given its surroundings."""
    known = IDENTIFIERS + after.encode("utf-8", "replace") + before.encode("utf-8", "replace")
    dictionary = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primed = zstandard.ZstdCompressor(level=16, write_content_size=False, dict_data=dictionary)
    raw = candidate.encode()
    return (len(primed.compress(raw)) - len(primed.compress(b""))) / len(raw)


def names_a_secret(before: str) -> bool:
    """Whether ``before`` ends in a sensitive word, or gives a value to a name with such a word in it."""
    if SENSITIVE_PHRASE.search(before):
        return True
    given = (before[:-1] if before.endswith(("'", '"')) else before).rstrip(" \t")
    name = given.rstrip(":=>")
    if name == given:
        return False
    name = name.rstrip(" \t")
    name = name[:-1] if name.endswith(("'", '"')) else name
    return bool(SENSITIVE_NAME.search(name[len(name.rstrip(NAME_CHARS)):]))


def find_secrets(text: str | None) -> list[Span]:
    """All secrets of one text, by start and kind. Spans of known formats never change."""
    if not text:
        return []
    spans = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNMENT_NAMES):
        spans += [Span(m.start(), "assign", m.end()) for m in ASSIGNMENT.finditer(text)
                  if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text)
                  if len(m[0]) >= 20]
    spans += [Span(m.start(), "hex", m.end()) for m in HEXADECIMAL.finditer(text)]
    # Strings and known spans are walked together in text order.
    known = iter(sorted(spans))
    span, reach, since = next(known, None), 0, 0
    for m in CANDIDATE.finditer(text):
        word = m[0]
        before = text[since:m.start()]
        since = m.start()
        while span and span.start < m.end():
            reach = max(reach, span.end)
            span = next(known, None)
        if word.isdigit() or reach > m.start():
            continue
        # No phrase is longer than three words, whatever their length.
        words = before.rsplit(None, 3)
        near = before[len(words[0]):] if len(words) > 3 else before
        if not names_a_secret(near):
            continue
        # Long words of prose are as new as keys, so one is measured only where a value is given.
        if re.fullmatch(r"[A-Za-z]?[a-z/-]+|[A-Z/-]+", word) and not SEPARATED.search(near):
            continue
        if novelty(word, text[max(0, m.start() - CONTEXT_CHARS):m.start()],
                   text[m.end():m.end() + CONTEXT_CHARS]) >= MIN_NEW_SHARE:
            spans.append(Span(m.start(), "novel", m.end()))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of (start, kind, end).

    Whole texts are read whatever their length. Null and empty texts have an
    empty array. Repeated rows are scanned one by one.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
        for batch, texts in text_chunks(batches, "text"):
            spans = [[s._asdict() for s in find_secrets(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("id")), pa.array(spans, kind)], ["id", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        scan, f"id {id_type}, spans array<struct<start: long, kind: string, end: long>>"
    ).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; other columns and rows stay."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, text_col):
            at = batch.schema.get_field_index(text_col)
            cleaned = pa.array([without_secrets(t, mark) for t in texts], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(
                [cleaned if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema)
    return docs.mapInArrow(redact, docs.schema)


def without_secrets(text: str | None, mark: str) -> str | None:
    """The text with each run of overlapping secrets replaced by ``mark``."""
    parts, done = [], 0
    for span in find_secrets(text):
        if span.start >= done:
            parts += [text[done:span.start], mark]
        done = max(done, span.end)
    return "".join([*parts, text[done:]]) if parts else text


def secret_digest(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per known format, a hash of their spans, and all spans as ``kind:start:end`` text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind != "novel")
    return scanned.select(id_col, *[count(k) for k in KINDS[:3]],
                          F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
