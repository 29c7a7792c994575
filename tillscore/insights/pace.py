"""Staff speed analyses: peak vs. off-peak, rolling windows, tier transitions and percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    hour,
    least,
    lit,
    posexplode,
    unix_date,
    when,
)

from tillscore.functions.clock import to_calendar_date, to_week_start
from tillscore.functions.tiers import RATED_TIERS
from tillscore.operators.filters import apply_channel_rules, filter_not_null
from tillscore.operators.former_staff import drop_former_staff
from tillscore.operators.quantiles import exact_quantiles
from tillscore.operators.speed import (
    duration_histogram,
    speed_totals,
    sum_totals_over,
    with_speed_metrics,
)
from tillscore.settings import DEFAULTS, ReportSettings

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ABSENT = "Absent"


def compare_peak_to_off_peak(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compare each staff member's speed in peak and off-peak hours."""
    is_peak = hour("completed_at").isin(list(settings.peak_hours)).alias("is_peak")
    totals = _aggregate_by_period(checkouts, former_staff, is_peak, settings)
    metrics = with_speed_metrics(totals, settings)

    def pivot_by_peak(column: str, default: object) -> tuple[Column, ...]:
        return tuple(
            coalesce(
                F.max(when(col("is_peak") == peak_flag, col(column))), lit(default)
            )
            for peak_flag in (True, False)
        )

    txns = pivot_by_peak("txns", 0)
    tiers = pivot_by_peak("speed_tier", "Gray")
    peak_mean, off_peak_mean = pivot_by_peak("avg_seconds", None)
    peak_rank, off_peak_rank = (
        array_position(lit(list(RATED_TIERS)), t) for t in tiers
    )
    tier_move = (
        when(least(peak_rank, off_peak_rank) == 0, "unknown")
        .when(peak_rank < off_peak_rank, "better")
        .when(peak_rank > off_peak_rank, "worse")
        .otherwise("same")
    )
    time_ratio = when((peak_mean > 0) & (off_peak_mean > 0), peak_mean / off_peak_mean)
    return metrics.groupBy("staff").agg(
        txns[0].alias("peak_txns"),
        txns[1].alias("off_peak_txns"),
        tiers[0].alias("peak_tier"),
        tiers[1].alias("off_peak_tier"),
        time_ratio.alias("time_ratio"),
        tier_move.alias("tier_move"),
    )


def compute_rolling_speed(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
    window_days: int = 7,
) -> DataFrame:
    """Compute speed per staff member and work date over the last `window_days` calendar days.

    The window includes the work date itself.
    """
    work_date = to_calendar_date(col("completed_at")).alias("work_date")
    daily_totals = _aggregate_by_period(checkouts, former_staff, work_date, settings)
    staff_window = Window.partitionBy("staff").orderBy(unix_date("work_date"))
    rolling_totals = sum_totals_over(
        daily_totals, staff_window.rangeBetween(1 - window_days, 0)
    )
    return with_speed_metrics(rolling_totals, settings).select(
        "staff", "work_date", "txns", "avg_seconds", "pct_within_target", "speed_tier"
    )


def count_weekly_tier_transitions(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count staff per week-over-week speed tier transition, treating absence as its own tier."""
    week = to_week_start(col("completed_at")).alias("week")
    weekly_metrics = with_speed_metrics(
        _aggregate_by_period(checkouts, former_staff, week, settings), settings
    )

    def get_tier(weeks_ago: int) -> Column:
        tier = F.max(when(col("weeks_ago") == weeks_ago, col("speed_tier")))
        return coalesce(tier, lit(ABSENT))

    current_and_next_week = array("week", date_add("week", 7))
    has_active_staff = bool_or(col("to_tier") != ABSENT).over(
        Window.partitionBy("week_start")
    )
    return (
        weekly_metrics.select("staff", "speed_tier", posexplode(current_and_next_week))
        .toDF("staff", "speed_tier", "weeks_ago", "week_start")
        .groupBy("week_start", "staff")
        .agg(get_tier(1).alias("from_tier"), get_tier(0).alias("to_tier"))
        .groupBy("week_start", "from_tier", "to_tier")
        .agg(count("*").alias("staff_count"))
        .withColumn("anyone_worked", has_active_staff)
        .filter("anyone_worked")
        .drop("anyone_worked")
    )


def compute_staff_percentiles(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute exact duration percentiles per staff member; null if they have no valid durations."""
    histogram = duration_histogram(checkouts, former_staff, settings)
    is_timed = col("seconds").isNotNull()
    timed_counts = histogram.groupBy("staff").agg(
        F.sum(col("txns") * is_timed.cast("int")).alias("timed_txns")
    )
    quantiles = exact_quantiles(
        histogram.filter(is_timed), ["staff"], "seconds", "txns", PERCENTILES
    )
    return timed_counts.join(quantiles, "staff", "left")


def _aggregate_by_period(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    period: Column,
    settings: ReportSettings,
) -> DataFrame:
    dated_checkouts = filter_not_null(
        apply_channel_rules(checkouts, settings), "completed_at"
    )
    return drop_former_staff(
        speed_totals(dated_checkouts, ["staff", period], settings), former_staff
    )
