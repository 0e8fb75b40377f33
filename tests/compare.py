"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("users", "questions", "replies", "question_follows", "question_likes", "reviews",
          "user_changes", "question_drafts", "reply_drafts", "edge_drafts")


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        # DuckDB hands DATE columns to pandas as midnight timestamps.
        return datetime.datetime(value.year, value.month, value.day)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    collected = df.collect()
    cols = df.columns
    return cols, sorted([tuple(_norm(v) for v in r) for r in collected],
                        key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                            for v in r))


def assert_same(spark_df, base_dir: str, sql: str) -> int:
    """Assert equal columns and equal multisets of rows; returns the row count."""
    cols, got = spark_rows(spark_df)
    expected_df = duckdb_frame(base_dir, sql)
    assert cols == list(expected_df.columns), (cols, list(expected_df.columns))
    want = rows(expected_df)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
    return len(got)
