"""Rows added to stored tables in batches, each batch a partition of its own.

Below one folder, ``batch_id=<id>`` holds the rows of a batch. Writing a batch
replaces its partition and no other, so a retry never counts twice. The stored
table itself is neither copied nor changed: readers take it and the added rows
as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from agora.session import path_exists
from agora.sources.io import typed


def batch_fingerprint(batch: DataFrame) -> str:
    """An id for a batch from its rows: row count and order-free hash sum."""
    row = batch.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64(*batch.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"batch-{row['n']}-{row['h'] or 0}"


def write_batch(rows: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Write the rows of a batch to its partition and return them as stored."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return read_batches(rows.sparkSession, path, rows.schema).filter(F.col("batch_id") == batch_id).drop("batch_id")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches, with their ``batch_id``."""
    return spark.read.schema(StructType(schema.fields).add("batch_id", StringType())).parquet(path)


def stored_batch(spark: SparkSession, path: str, batch_id: str) -> DataFrame | None:
    """The rows of one batch, or None if it was not written or has none."""
    partition = f"{path}/batch_id={batch_id}"
    return spark.read.parquet(partition) if path_exists(spark, partition) else None


def with_added(stored: DataFrame, folder: str, name: str) -> DataFrame:
    """Forum table ``name`` with the rows of all batches below ``folder``.

    Batches that fill several tables name each row's table in ``table_name``.
    """
    spark, path = stored.sparkSession, f"{folder}/rows"
    if not path_exists(spark, path):
        return stored
    names = StructType(stored.schema.fields).add("table_name", StringType())
    added = read_batches(spark, path, names).filter(F.coalesce("table_name", F.lit(name)) == name)
    return stored.unionByName(typed(added, name))
