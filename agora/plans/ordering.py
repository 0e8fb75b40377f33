"""Order-dependent numbering without a single-task window.

A global ``row_number()`` or running maximum over a whole table runs in one
task. These helpers range-partition the rows by the ordering, number or scan
each partition in parallel, and add what the earlier partitions contribute.
The per-partition summaries are one row per partition (a few thousand at
most), combined with a small window and broadcast back.

The range-partitioned frame is checkpointed to the session's reliable
checkpoint folder first, so that counting and numbering see the same
partition boundaries even if a task is retried on another executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.session import checkpoint_root

_PID, _POS = "_agora_pid", "_agora_pos"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(df: DataFrame, order: list[Column | str], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, with partition and position."""
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(_partitions(df, partitions), *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    return ranged.checkpoint(eager=True)


def _earlier(summary: DataFrame, value: str, agg) -> DataFrame:
    """Per partition, ``agg`` of ``value`` over all earlier partitions.

    The summary has one row per partition, so the single-partition window here
    is bounded by the partition count, and the result is safe to broadcast.
    """
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(summary.select(_PID, agg(value).over(before).alias("_agora_before")))


def with_consecutive_ids(df: DataFrame, order: list[Column | str], start: int,
                         id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... in ascending ``order``.

    ``order`` must be a total order over the rows (for example a unique
    ``seq``); ties are numbered in an arbitrary but fixed order.
    """
    ranged = _ranged(df, order, partitions)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_agora_n"))
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = (ranged.join(_earlier(counts, "_agora_n", F.sum), _PID)
                .withColumn(id_col, F.lit(start).cast("long")
                            + F.coalesce(F.col("_agora_before"), F.lit(0)).cast("long")
                            + local + 1))
    return numbered.drop(_PID, _POS, "_agora_before")


def with_prefix_max(df: DataFrame, order: list[Column | str], value: str, out_col: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = the largest ``value`` over all rows strictly earlier in ``order``.

    NULL for the first row. Each partition takes a running maximum with a
    window over its own rows; the maxima of earlier partitions come from a
    one-row-per-partition summary.
    """
    ranged = _ranged(df, order, partitions)
    maxima = ranged.groupBy(_PID).agg(F.max(value).alias("_agora_max"))
    within = Window.partitionBy(_PID).orderBy(F.col(_POS)).rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = (ranged.join(_earlier(maxima, "_agora_max", F.max), _PID)
               .withColumn(out_col, F.greatest(F.max(value).over(within),
                                               F.col("_agora_before"))))
    return scanned.drop(_PID, _POS, "_agora_before")


def rank_all(df: DataFrame, order: list[Column | str], rank_col: str = "rank") -> DataFrame:
    """A 1-based rank column over the whole frame, computed without one-task windows."""
    return with_consecutive_ids(df, order, 0, rank_col)


def rank_top(df: DataFrame, order: list[Column | str], n: int, rank_col: str = "rank"
             ) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank; all rows when ``n < 0``.

    A bounded ``n`` plans as a per-partition top-n merged in one task
    (TakeOrderedAndProject), so the window that numbers them sees at most n rows.
    """
    if n < 0:
        return rank_all(df, order, rank_col)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
