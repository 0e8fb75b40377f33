"""Mixing document sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash of their id. A document's
virtual finish time is the number of words its source has delivered up to and
including it, divided by the source's target. Taking documents in order of
finish time serves all sources in proportion to their targets; the mix ends
where its words reach the budget, the total size of all sources. A source
whose target exceeds its size is delivered again, ``max_passes`` times at most.

Running totals are kept for ranges of the shuffled order, at most ``RANGES`` of
them and one more per source, and shared out evenly among the documents of a
range. Small sources have one document in most ranges, so their times are
exact. The table of ranges stays short at any size, which lets every document
find its time while it is read: texts move once, to their place in the mix.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.steps import StepTables

WORD = r"[^\x20\x09-\x0D]+"
MAX_PASSES = 3
WEIGHTS = (1, 2, 3)
ROWS_PER_BIN = 5000
RANGES = 20_000


class Schedule(NamedTuple):
    """When documents are served: ``sources``, running totals of ``ranges``, and the ``end`` of the mix."""

    sources: DataFrame
    ranges: DataFrame
    end: float


def word_count(text: str | Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, rows), one row per source.

    Sources in code-point order, null last, take the weights in turn. A target
    stops at ``max_passes`` times its source's size, and the excess goes to
    the others by weight: each ends at its limit or at one common level.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = (sources
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
                .withColumn("most", F.col("source_size") * max_passes))
    fills = Window.orderBy(F.col("most") / F.col("weight"), F.col("source"))
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (weighted
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("most").over(before), F.lit(0)))
                        / F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "most", "level"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
                max_passes: int = MAX_PASSES, seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: how often the mix takes it.

    Columns: the id, ``size`` in words, ``source_size`` and ``target`` of its
    source, ``taken`` (words taken, repeats counted), ``copies``, and
    ``finish_time`` and ``pass_time``: the virtual times at which the first
    copy ends and by which each repeat follows. A null or empty text has size
    0; null sources are one source. Repeated rows are mixed as separate
    documents. Equal input gives an equal plan.
    """
    timed, schedule = _schedule(docs, id_col, text_col, source_col, weights, max_passes, seed)
    return (timed.withColumn("copies", _copies(schedule.end, max_passes))
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies",
                    "finish_time", "pass_time"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
                    max_passes: int = MAX_PASSES, seed: int = 42) -> DataFrame:
    """The documents that ``mixing_plan`` takes, one row per copy, sorted by virtual finish time.

    Keeps the columns of ``docs`` and adds ``mix_time``, in place of an earlier
    column of that name. Documents without words are left out.
    """
    _, schedule = _schedule(docs, id_col, text_col, source_col, weights, max_passes, seed)
    rows = docs.drop("mix_time").select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"),
        F.col(source_col).cast("string").alias("source"), _place(id_col, text_col, seed).alias("place"))
    copies = (_with_times(rows, schedule.sources, schedule.ranges)
              .withColumn("copies", _copies(schedule.end, max_passes)).where("size > 0 AND copies > 0")
              .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))))
    return (copies.select("doc", "id", (F.col("finish_time") + F.col("pass") * F.col("pass_time")).alias("mix_time"))
            .orderBy("mix_time", "id").select("doc.*", "mix_time"))


def _place(id_col: str, text_col: str, seed: int) -> Column:
    """A document's place in its shuffled source, from 0 up to 1; without an id, its text decides."""
    unnamed = F.when(F.col(id_col).isNull(), F.col(text_col))
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), unnamed), 12) / 2.0 ** 52


def _schedule(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[int, ...],
              max_passes: int, seed: int) -> tuple[DataFrame, Schedule]:
    """Every document with its virtual times, and the short tables they come from."""
    store = StepTables(docs.sparkSession, "mixing")
    sized = store.keep(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"), _place(id_col, text_col, seed).alias("place")))
    all_rows = F.sum("rows").over(Window.partitionBy())
    sources = store.keep(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
        weights, max_passes)
        .select(F.monotonically_increasing_id().alias("source_no"), F.col("source").alias("name"), "source_size",
                "target", F.ceil(F.col("rows") * RANGES / all_rows).alias("parts")))
    ranges = store.keep(
        _with_ranges(sized, sources).groupBy("source_no", "part")
        .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
        .withColumn("earlier", F.sum("words").over(Window.partitionBy("source_no").orderBy("part")) - F.col("words")))
    timed = store.keep(_with_times(sized, sources, ranges)
                       .select("id", "size", "source_size", "target", "finish_time", "pass_time"))
    end = _end_of_mix(timed, max_passes)
    store.keep_only(sources, ranges, timed)
    return timed, Schedule(sources, ranges, end)


def _with_ranges(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return (rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("part", F.floor(F.col("place") * F.col("parts"))))


def _with_times(rows: DataFrame, sources: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``finish_time`` and ``pass_time`` to rows of (source, place)."""
    nth = F.floor((F.col("place") * F.col("parts") - F.col("part")) * F.col("rows")) + 1
    served = F.col("earlier") + F.col("words") * (nth / F.col("rows"))
    return (_with_ranges(rows, sources).join(ranges, ["source_no", "part"])
            .withColumn("finish_time", F.try_divide(served, "target"))
            .withColumn("pass_time", F.try_divide(F.col("source_size").cast("double"), "target")))


def _copies(end: float, max_passes: int) -> Column:
    """How often a document is taken by the end of the mix."""
    copies = F.least(F.lit(max_passes), F.greatest(F.lit(0), _passes_by(F.lit(end), max_passes)))
    return F.coalesce(copies, F.lit(0)).cast("long")


def _passes_by(time: Column, max_passes: int) -> Column:
    """Copies of a document finished by ``time``."""
    return sum((F.col("finish_time") + p * F.col("pass_time") <= time).cast("int")
               for p in range(max_passes))


def _end_of_mix(timed: DataFrame, max_passes: int) -> float:
    """The last virtual finish time at which the words served stay within the budget."""
    total = timed.agg(F.sum("size").alias("words"), F.count("*").alias("rows")).first()
    if not total.words:
        return 0.0
    bins = -(-total.rows // ROWS_PER_BIN)
    copies = (timed.withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
              .withColumn("time", F.col("finish_time") + F.col("p") * F.col("pass_time"))
              .where("size > 0 AND target > 0")
              .withColumn("bin", F.floor(F.col("time") * bins)))
    sums = (copies.groupBy("bin").agg(F.sum("size").alias("words"), F.max("time").alias("time"))
            .withColumn("so_far", F.sum("words").over(Window.orderBy("bin"))))
    over = sums.where(F.col("so_far") > total.words).orderBy("bin").select(
        "bin", (F.col("so_far") - F.col("words")).alias("before")).first()
    if over is None:
        return float(sums.agg(F.max("time")).first()[0])
    last = (copies.where(F.col("bin") == over.bin)
            .withColumn("so_far", F.sum("size").over(Window.orderBy("time")) + over.before)
            .agg(F.max(F.when(F.col("so_far") <= total.words, F.col("time")))).first()[0])
    return float(last) if last is not None else over.bin / bins * (1 - 1e-12)
