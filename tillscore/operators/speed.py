"""Checkout speed metrics.

Every speed metric is derived from four additive totals. Jobs pre-aggregate checkouts to these
before any shuffle, so a hot key, such as a shared login with a third of all sales, causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tillscore.functions.display import mmss
from tillscore.functions.metrics import mean_seconds, percent, round_half_even
from tillscore.functions.tiers import speed_tier
from tillscore.operators.filters import (
    aggregate_in_store_if_any,
    filter_counter_checkouts,
)
from tillscore.operators.former_staff import drop_former_staff
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

TOTALS_COLUMNS = ("txns", "timed_txns", "within_target", "total_seconds")
TOTALS_SCHEMA = (
    "txns bigint, timed_txns bigint, within_target bigint, total_seconds double"
)
SPEED_COLUMNS = (
    "staff",
    "txns",
    "avg_seconds",
    "avg_mmss",
    "pct_within_target",
    "speed_tier",
)

Keys = Sequence[str | Column]


def with_row_totals(
    checkouts_df: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Add per-checkout totals. A null duration counts towards `txns` but not `within_target`."""
    seconds = col("seconds")
    is_within_target = coalesce(seconds <= settings.target_seconds, lit(False))
    return checkouts_df.withColumns(
        {
            "txns": lit(1).cast("long"),
            "timed_txns": seconds.isNotNull().cast("long"),
            "within_target": is_within_target.cast("long"),
            "total_seconds": coalesce(seconds, lit(0.0)),
        }
    )


def totals_agg_exprs(weight: Column | int = 1) -> list[Column]:
    """Return a weighted sum expression for each of the four totals, aliased to its column name."""
    return [F.sum(col(column) * weight).alias(column) for column in TOTALS_COLUMNS]


def sum_totals(totals: DataFrame, keys: Keys) -> DataFrame:
    """Aggregate totals to one row per key."""
    return totals.groupBy(*keys).agg(*totals_agg_exprs())


def sum_totals_over(totals: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's totals with their sums over a window."""
    return totals.withColumns(
        {column: F.sum(column).over(window) for column in TOTALS_COLUMNS}
    )


def speed_totals(
    checkouts_df: DataFrame, keys: Keys, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Aggregate all the given checkouts to totals per key."""
    return sum_totals(with_row_totals(checkouts_df, settings), keys)


def reportable_totals(
    checkouts_df: DataFrame,
    former_staff_df: DataFrame | None,
    extra_keys: Keys = (),
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Aggregate reportable checkouts to totals per staff member and any `extra_keys`."""
    counter_df = filter_counter_checkouts(checkouts_df, settings)
    totals = aggregate_in_store_if_any(
        with_row_totals(counter_df, settings), ["staff", *extra_keys], sum_totals
    )
    return drop_former_staff(totals, former_staff_df)


def duration_histogram(
    checkouts_df: DataFrame,
    former_staff_df: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count reportable checkouts as `txns` per staff member and `seconds` value, including null."""
    counts_df = aggregate_in_store_if_any(
        filter_counter_checkouts(checkouts_df, settings),
        ["staff", "seconds"],
        lambda df, keys: df.groupBy(*keys).count(),
    )
    current_staff_df = drop_former_staff(
        counts_df.withColumnRenamed("count", "txns"), former_staff_df
    )
    return materialise(current_staff_df, "durations")


def mean_duration() -> Column:
    """Return the mean duration for a row of totals, or null if no checkout was timed."""
    return try_divide("total_seconds", "timed_txns")


def with_speed_metrics(
    totals: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Add avg_seconds, avg_mmss, pct_within_target and speed_tier to rows of totals."""
    avg_seconds = col("avg_seconds")
    pct_within_target = percent(col("within_target"), col("txns"))
    return totals.withColumn(
        "avg_seconds", mean_seconds(col("total_seconds"), col("timed_txns"))
    ).withColumns(
        {
            "avg_mmss": mmss(avg_seconds),
            "pct_within_target": round_half_even(pct_within_target, 1),
            "speed_tier": speed_tier(
                col("txns"), avg_seconds, pct_within_target, settings
            ),
        }
    )


def speed_report(
    checkouts_df: DataFrame,
    former_staff_df: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return count, mean duration, percent within target and speed tier per current staff member."""
    totals = reportable_totals(checkouts_df, former_staff_df, settings=settings)
    return with_speed_metrics(totals, settings).select(*SPEED_COLUMNS)


def speed_report_from_totals(
    totals: DataFrame,
    former_staff_df: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Build the speed report from stored totals.

    The totals must be built from `filter_counter_checkouts` output and keep `is_in_store` as a
    grouping key.
    """
    per_staff_df = aggregate_in_store_if_any(totals, ["staff"], sum_totals)
    current_staff_df = drop_former_staff(per_staff_df, former_staff_df)
    return with_speed_metrics(current_staff_df, settings).select(*SPEED_COLUMNS)
