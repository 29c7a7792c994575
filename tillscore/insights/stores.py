"""Load and speed metrics by store, hour and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    hour,
    lit,
    min_by,
    pmod,
    struct,
    weekday,
    when,
)

from tillscore.functions.clock import to_calendar_date, in_hours
from tillscore.operators.filters import apply_channel_rules, filter_not_null
from tillscore.operators.former_staff import drop_former_staff
from tillscore.operators.grids import expand_grid
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.ordering import with_row_number
from tillscore.operators.speed import mean_duration, speed_totals, totals_agg_exprs
from tillscore.settings import DEFAULTS, ReportSettings


def build_load_profile(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Aggregate checkout volume, staffing and speed by store, weekday (1 is Monday) and hour."""
    dated_checkouts = filter_not_null(
        apply_channel_rules(checkouts, settings), "completed_at"
    )
    completed_at = col("completed_at")
    group_keys = [
        "store_id",
        "staff",
        to_calendar_date(completed_at).alias("day"),
        hour(completed_at).alias("hour_of_day"),
    ]
    staff_hours = drop_former_staff(
        speed_totals(dated_checkouts, group_keys, settings), former_staff
    )
    return (
        staff_hours.groupBy(
            "store_id", (weekday("day") + 1).alias("day_of_week"), "hour_of_day"
        )
        .agg(
            *totals_agg_exprs(),
            count_distinct("day").alias("open_days"),
            count("*").alias("staff_hours"),
        )
        .select(
            "store_id",
            "day_of_week",
            "hour_of_day",
            "txns",
            "open_days",
            "staff_hours",
            (col("txns") / col("staff_hours")).alias("txns_per_staff_hour"),
            mean_duration().alias("avg_seconds"),
            "within_target",
        )
    )


def find_busiest_hours(
    checkouts: DataFrame, settings: ReportSettings = DEFAULTS, window_hours: int = 5
) -> DataFrame:
    """Find each store's busiest window of `window_hours` hours and compare it with the configured peak.

    Windows may wrap past midnight. Ties are broken by the earliest start hour.
    """
    hourly_counts = (
        filter_not_null(checkouts, "hour_of_day")
        .groupBy("store_id", "hour_of_day")
        .count()
    )
    start_hour = pmod(col("hour_of_day") - col("hours_in"), lit(24))
    window_counts = (
        expand_grid(hourly_counts, hours_in=range(window_hours))
        .groupBy("store_id", start_hour.alias("start_hour"))
        .agg(
            F.sum("count").alias("in_window"),
            F.sum(when(col("hours_in") == 0, col("count")).otherwise(0)).alias(
                "in_hour"
            ),
        )
    )
    is_peak = in_hours(col("start_hour"), settings.peak_hours)
    return window_counts.groupBy("store_id").agg(
        F.sum("in_hour").alias("txns"),
        min_by("start_hour", struct(-col("in_window"), "start_hour")).alias(
            "start_hour"
        ),
        F.max("in_window").alias("best_txns"),
        F.sum(col("in_hour") * is_peak.cast("int")).alias("default_txns"),
    )


def aggregate_by_channel(
    checkouts: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Aggregate volume and speed by order type and source, with subtotals, before any filtering."""
    channel_cols = ["order_type", "order_source"]
    grain = get(
        lit(["type_source", "type", "source", "all"]), grouping_id().cast("int")
    )
    return (
        speed_totals(checkouts, channel_cols, settings)
        .cube(*channel_cols)
        .agg(grain.alias("grain"), *totals_agg_exprs())
        .select(
            "grain",
            *channel_cols,
            "txns",
            mean_duration().alias("avg_seconds"),
            "within_target",
        )
    )


def rank_stores(
    store_scorecard: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Rank stores by sign-ups per checkout, and find each store's top eligible staff member."""
    sort_key = struct(-col("per_100"), -col("txns"), "staff")
    store_totals = store_scorecard.groupBy("store_id").agg(
        count("*").alias("staff_count"),
        count_if(col("speed_tier") == "Green").alias("green_staff"),
        count_if(col("speed_tier") == "Red").alias("red_staff"),
        F.sum("txns").alias("txns"),
        F.sum("acquisitions").alias("acquisitions"),
        (F.sum("acquisitions") / F.sum("txns")).alias("signup_rate"),
        min_by("staff", when(col("txns") >= settings.min_txns, sort_key)).alias(
            "top_staff"
        ),
    )
    numbered = with_row_number(store_totals, [desc("signup_rate"), "store_id"], "place")
    ranks = numbered.groupBy("signup_rate").agg(F.min("place").alias("signup_rank"))
    return skew_safe_join(numbered, ranks, ["signup_rate"]).select(
        *store_totals.drop("top_staff").columns, "signup_rank", "top_staff"
    )
