"""Key arguments, key predicates and collapsing re-delivered copies."""

from __future__ import annotations

import numbers

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.session import scratch_path


def check_key(value, name: str = "id"):
    """Accept an integer key or None; anything else is a caller error.

    Without this check a string such as ``'abc'`` would only fail deep inside
    a Spark job with a cast error.
    """
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, numbers.Integral):
        raise TypeError(f"{name} must be an integer or None, not {type(value).__name__}")
    return int(value)


def check_text(value, name: str = "name"):
    if value is None or isinstance(value, str):
        return value
    raise TypeError(f"{name} must be a string or None, not {type(value).__name__}")


def key_equals(column: str, value) -> Column:
    """Plain SQL equality with a bound key: a NULL key matches nothing."""
    if value is None:
        return F.lit(False)
    return F.col(column) == F.lit(value).cast(T.LongType())


def once(df: DataFrame, key: str = "id") -> DataFrame:
    """Collapse exact re-delivered copies, which always share their key.

    Deduplicating on the key alone hashes one long per row instead of every
    column, which matters for bodies of up to 100,000 characters.
    """
    return df.dropDuplicates([key])


def receiver_ids(receivers: DataFrame, alias: str, key: str = "id") -> DataFrame:
    """The key column of a receiver frame, renamed for a join."""
    return receivers.select(F.col(key).alias(alias))


def written_keys(keys: DataFrame) -> DataFrame:
    """A list of keys, written so that joins know its size: a short one then travels to the rows it is joined with."""
    path = scratch_path(keys.sparkSession, "keys")
    keys.write.parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)


def once_by_repeats(df: DataFrame, key: str = "id") -> DataFrame:
    """Like ``once``, but only rows whose key repeats are shuffled with all their columns.

    For tables with long texts and few copies.
    """
    repeated = written_keys(df.groupBy(key).count().filter("count > 1").select(key))
    copies = df.join(repeated, key, "left_semi").dropDuplicates([key])
    return df.join(repeated, key, "left_anti").unionByName(copies)
