"""Workarounds for cases where the Spark optimiser underestimates per-row cost."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block predicate pushdown through expensive expressions.

    Spark would push a downstream filter below the projection, duplicating the whole expression for
    each column reference. It cannot push the filter through a generator, and this generator emits
    each row exactly once.
    """
    columns_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline_outer(array(columns_struct)))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step with high row fan-out.

    Spark sizes tasks by their input, so it would otherwise run the whole step on a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
