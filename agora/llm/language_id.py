"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed by
zstandard once per dictionary, and the language whose dictionary leaves the
fewest bytes wins. The relative lead over the second is the score; a text
whose lead is too small for its length is rejected as unclear.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.words import text_chunks

UNKNOWN = "und"
SAMPLE_DOCS = 100
SAMPLE_CHARS = 1000
PIECE_CHARS = 4000
MIN_SCORE = 0.005
CLEAR_CHARS = 200
DICTIONARY_BYTES = 30_000
LEVEL = 6
SHORT_LEVEL = 12
_NOT_LETTERS = regex.compile(r"\P{L}+")


def plain_letters(text: str | None) -> str:
    """Lower-case words of letters with single spaces between them."""
    return _NOT_LETTERS.sub(" ", text or "").strip().lower()


def train_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       docs_per_lang: int = SAMPLE_DOCS, chars_per_doc: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary per language from a bounded sample of labelled texts.

    About ``docs_per_lang`` different texts per language, drawn by a hash of
    the text, give ``chars_per_doc`` characters each. A language with fewer
    texts gives all, and copies count once. Rows without text or language are
    not used.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    counts = usable.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 12) / 2.0 ** 52
    rows = (usable.select("lang", F.substring("text", 1, chars_per_doc).alias("sample"), draw.alias("draw"))
            .join(counts, "lang").where(F.col("draw") * F.col("texts") < docs_per_lang)
            .distinct().orderBy("lang", "draw", "sample").select("lang", "sample").collect())
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(plain_letters(row["sample"]))
    joined = {lang: " ".join(dict.fromkeys(parts)).encode() for lang, parts in sorted(samples.items())}
    # Dictionaries of one length, so that none wins by size alone.
    return {lang: d[:DICTIONARY_BYTES] for lang, d in joined.items() if d}


Compressors = dict[str, zstandard.ZstdCompressor]


def compressors(dictionaries: dict[str, bytes]) -> tuple[Compressors, Compressors]:
    """Compressors by language: for texts in general, and a more thorough set for short ones."""
    sets = []
    for level in (LEVEL, SHORT_LEVEL):
        by_lang = {}
        for lang, data in dictionaries.items():
            primed = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed.precompute_compress(level=level)
            by_lang[lang] = zstandard.ZstdCompressor(dict_data=primed, write_content_size=False)
        sets.append(by_lang)
    return sets[0], sets[1]


def closest_language(text: str | None, sets: tuple[Compressors, Compressors]) -> tuple[str, float, bool]:
    """(language, score from 0 to 1, whether it is clear) of one whole text."""
    letters = plain_letters(text)
    by_lang = sets[len(letters) < CLEAR_CHARS]
    if not letters or not by_lang:
        return UNKNOWN, 0.0, False
    # Long texts would become their own dictionary, so they are compressed in pieces.
    pieces = [letters[i:i + PIECE_CHARS].encode("utf-8", "replace")
              for i in range(0, len(letters), PIECE_CHARS)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in by_lang.items())
    best, lang = sizes[0]
    second = sizes[1][0] if len(sizes) > 1 else sum(map(len, pieces)) + best
    score = (second - best) / second
    return lang, score, score >= MIN_SCORE or (len(letters) < CLEAR_CHARS and score > 0)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``lang_pred``, ``score`` and ``clear``.

    A text that is null or has no letter is ``und`` with score 0 and not clear.
    ``clear`` is also false when the lead is below ``MIN_SCORE``. Under
    ``CLEAR_CHARS`` letters, where one byte may be all there is to win, any lead
    is clear. A tie never is.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = compressors(dictionaries)
        for batch, texts in text_chunks(batches, "text"):
            langs, scores, clear = zip(*[closest_language(t, sets) for t in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index("id")), pa.array(langs, pa.string()),
                 pa.array(scores, pa.float64()), pa.array(clear, pa.bool_())],
                ["id", "lang_pred", "score", "clear"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        identify, f"id {id_type}, lang_pred string, score double, clear boolean").withColumnRenamed("id", id_col)


def clear_documents(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is clear, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = compressors(dictionaries)
        for batch, texts in text_chunks(batches, text_col):
            yield batch.filter(pa.array([closest_language(t, sets)[2] for t in texts], pa.bool_()))
    return docs.mapInArrow(keep, docs.schema)
