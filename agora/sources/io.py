"""Writers: typed copies and table replacement.

A table is a folder of Parquet files. Replacing writes the given rows with
the declared schema and column order.
Executors write their own partitions in parallel, and a failed task is
retried by Spark's commit protocol without leaving partial files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from agora.operators.integrity import table_load_stats
from agora.operators.lookups import project_entity
from agora.sources.forum import Forum, read_table, table_path
from agora.sources.schemas import FORUM_SCHEMAS, FORUM_TABLES


def typed(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of forum table ``name``, in order, with declared types."""
    return project_entity(df, name)


def write_table(df: DataFrame, target_dir: str, name: str, mode: str = "overwrite") -> str:
    """Write one forum table under ``target_dir`` with its declared schema."""
    path = table_path(target_dir, name)
    typed(df, name).write.mode(mode).parquet(path)
    return path


def replace_tables(spark: SparkSession, frames: dict[str, DataFrame], target_dir: str
                   ) -> DataFrame:
    """Create or overwrite the five forum tables at ``target_dir`` and read them back.

    Earlier contents of each target table are discarded. A missing or empty
    frame yields an empty but readable table with the declared schema. Rows
    are written as given; checking them is the integrity report's job.
    Returns one row per table with the number of rows read back.
    """
    counts = []
    for name in FORUM_TABLES:
        df = frames.get(name)
        if df is None:
            df = spark.createDataFrame([], FORUM_SCHEMAS[name])
        write_table(df, target_dir, name)
        back = read_table(spark, target_dir, name)
        counts.append(back.groupBy().count().selectExpr(f"'{name}' AS table_name",
                                                        "CAST(count AS BIGINT) AS rows"))
    return reduce(DataFrame.unionByName, counts)


def forum_load(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Read the five tables with declared schemas, write typed copies, report counts.

    Reading fails when a declared column is missing or has another type. The
    report holds, per table: stored rows, distinct rows, distinct rows with a
    NULL required value, and ids held by two or more stored rows. It is
    computed from the typed copies, so the source is scanned once.
    """
    reports = []
    for name in FORUM_TABLES:
        write_table(read_table(spark, source_dir, name), target_dir, name)
        reports.append(table_load_stats(read_table(spark, target_dir, name), name))
    return reduce(DataFrame.unionByName, reports)


def load_copy(spark: SparkSession, target_dir: str) -> Forum:
    """The forum as written by ``forum_load`` or ``replace_tables``."""
    return Forum(**{n: read_table(spark, target_dir, n) for n in FORUM_TABLES})
