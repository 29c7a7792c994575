"""Join helpers that tolerate data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame that may have skewed keys to a lookup table with few rows per key.

    Spark broadcasts the lookup table if its measured size is small enough. Otherwise adaptive
    query execution (AQE) splits skewed partitions across tasks, but only if both sides come
    directly from a shuffle and no downstream step relies on the join's partitioning. An aggregation
    on the join keys, before or after, prevents that. The extra hash key gives the join its own
    partitioning, so the skew optimisation always applies.
    """
    key_hash = xxhash64(*(_widen_join_key(df, lookup_df, key) for key in on))
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup_df.withColumn("_key_hash", key_hash), [*on, "_key_hash"], how)
        .drop("_key_hash")
    )


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `stored`, replacing rows with matching keys. Keys must not be null."""
    return stored.join(changes, list(keys), "left_anti").unionByName(changes)


def _widen_join_key(df: DataFrame, lookup_df: DataFrame, key: str) -> Column:
    """Cast a join key to the wider of its two types, since a value's hash depends on its type."""
    if df.schema[key].dataType == lookup_df.schema[key].dataType:
        return col(key)
    return col(key).cast(df.select(key).union(lookup_df.select(key)).schema[0].dataType)
