"""Shared pieces of the streaming jobs: sources, runs and changelog result tables.

A stream reads one table's Parquet files with the declared schema. Runs use
``trigger(availableNow=True)``: everything present is processed in bounded
micro-batches and the query stops, so the same code serves a scheduled
catch-up job or, with a processing-time trigger, a continuous one. The
checkpoint folder records offsets and state, so a restart resumes where the
last committed batch ended: nothing is lost and nothing is counted twice.

Aggregating streams keep their result as a changelog table: each micro-batch
writes the keys it changed to its own ``batch_id=<n>`` partition, replacing
that partition if the batch is re-run after a failure. The current result
is the latest row per key, computed by a grouped ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from agora.session import is_directory
from agora.sources.forum import table_path
from agora.sources.schemas import ALL_SCHEMAS


def read_stream(spark: SparkSession, base_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table under ``base_dir`` with its declared schema.

    ``<table>.parquet`` may be a folder of part files, to which new files are
    added as data arrives (each new file is picked up once), or a single
    file.
    """
    path = table_path(base_dir, table)
    reader = spark.readStream.schema(ALL_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return (reader.option("pathGlobFilter", f"{table}.parquet")
            .option("recursiveFileLookup", "false").parquet(base_dir))


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` run ends; raise if it failed.

    A first catch-up on a large table may take long, so there is no time limit
    unless the caller sets one.
    """
    finished = True if timeout_s is None else query.awaitTermination(timeout_s)
    if timeout_s is None:
        query.awaitTermination()
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def changelog_writer(path: str):
    """A ``foreachBatch`` function that writes each batch's changed rows to its partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return write


def latest_per_key(changes: DataFrame, path: str, key: list[str], columns: list[str],
                   until: int | None = None) -> DataFrame:
    """The newest row per key of a changelog table with the columns of ``changes``.

    The declared columns make a log without any row readable. ``until`` leaves
    out what later batches wrote.
    """
    schema = StructType([*changes.schema.fields, StructField("batch_id", LongType())])
    log = changes.sparkSession.read.schema(schema).parquet(path)
    if until is not None:
        log = log.filter(F.col("batch_id") <= until)
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*columns), F.col("batch_id")).alias("row"))
    return latest.select(*key, *[F.col(f"row.{c}").alias(c) for c in columns])
