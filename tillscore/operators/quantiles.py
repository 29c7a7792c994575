"""Exact per-group quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tillscore.operators.ordering import running_total, running_total_in_one_task

VALUES_PER_TASK = 100_000


def exact_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per key with a linearly interpolated column for each entry in `quantiles`.

    `histogram_df` has one row per key and distinct non-null value, with its count. It is read twice.
    If any group has more than `values_per_task` distinct values, groups are split across tasks.
    """
    fits_in_one_task = (
        histogram_df.groupBy(*keys)
        .count()
        .filter(col("count") > values_per_task)
        .isEmpty()
    )
    running_total_fn = running_total_in_one_task if fits_in_one_task else running_total
    cumulative_df = running_total_fn(histogram_df, keys, [value_col], col(count_col))
    return cumulative_df.groupBy(*keys).agg(
        *(
            _interpolate_quantile(col(value_col), quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def _interpolate_quantile(value: Column, quantile: float) -> Column:
    position = (col("group_total") - 1) * quantile
    lower = F.max(when(col("preceding") <= floor(position), value))
    upper = F.max(when(col("preceding") <= ceil(position), value))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
