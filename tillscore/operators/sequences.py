"""Sessionisation of checkouts into shifts, and grouping of consecutive days or weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_date

from tillscore.functions.clock import HOUR, interval, time_bucket
from tillscore.operators.filters import filter_not_null
from tillscore.operators.speed import with_row_totals
from tillscore.settings import DEFAULTS, ReportSettings

# A longer gap between a staff member's checkouts in the same store starts a new shift.
SHIFT_GAP_SECONDS = 2 * HOUR

WORKER_KEYS = ("store_id", "staff")


def build_partial_shifts(
    checkouts_df: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Pre-aggregate checkouts into at most twelve partial shifts per staff member, store and day.

    Checkouts in a time bucket as wide as the shift gap always belong to the same shift, so they can
    be aggregated before the shuffle. The later sort scales with the date range, not sales volume.
    """
    completed_at = col("completed_at")
    bucketed_df = with_row_totals(
        filter_not_null(checkouts_df, "completed_at"), settings
    ).withColumns(
        {
            "shift_start": completed_at,
            "shift_end": completed_at,
            "part": time_bucket(completed_at, SHIFT_GAP_SECONDS),
        }
    )
    return _aggregate_shift_parts(bucketed_df)


def merge_partial_shifts(partial_shifts_df: DataFrame) -> DataFrame:
    """Merge partial or complete shifts that overlap or are at most `SHIFT_GAP_SECONDS` apart."""
    window = Window.partitionBy(*WORKER_KEYS).orderBy("shift_start")
    max_previous_end = F.max("shift_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_shift = col("shift_start") > max_previous_end + interval(SHIFT_GAP_SECONDS)
    flagged_df = partial_shifts_df.withColumn("starts_anew", is_new_shift)
    return _aggregate_shift_parts(
        flagged_df.withColumn("part", count_if("starts_anew").over(window))
    )


def _aggregate_shift_parts(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*WORKER_KEYS, "part")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("txns").alias("txns"),
            F.sum("within_target").alias("within_target"),
        )
        .drop("part")
    )


def group_by_consecutive_dates(
    df: DataFrame, keys: Sequence[str], date_col: str, step_days: int
) -> GroupedData:
    """Group by key and by `run` of dates `step_days` apart (gaps and islands).

    Expects one row per key and date.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    return df.withColumn("run", unix_date(date_col) - row_number * step_days).groupBy(
        *keys, "run"
    )
