"""Typed readers for the forum tables and the frozen ``Forum`` value."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agora.sources.schemas import ALL_SCHEMAS, FORUM_TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise unless every declared column is stored, by exact name, with its type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in stored_types:
            problems.append(f"missing column {f.name}")
        elif stored_types[f.name] != f.dataType:
            problems.append(f"column {f.name} is {stored_types[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema, never an inferred one.

    The file footer is checked first (no data is scanned), so a missing or
    retyped column fails here instead of turning into NULLs downstream.
    """
    declared = schema or ALL_SCHEMAS[name]
    path = table_path(base_dir, name)
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Forum:
    """The five forum tables as DataFrames, exactly as stored (copies included)."""

    users: DataFrame
    questions: DataFrame
    replies: DataFrame
    question_follows: DataFrame
    question_likes: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_table(self, name: str, df: DataFrame) -> "Forum":
        return replace(self, **{name: df})


def load_forum(spark: SparkSession, base_dir: str) -> Forum:
    """Open the five forum tables under ``base_dir`` with their declared schemas."""
    return Forum(**{name: read_table(spark, base_dir, name) for name in FORUM_TABLES})
