"""Week-ahead forecast of hourly checkout volume per store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from tillscore.functions.clock import HOUR, HOURS_PER_WEEK, interval, time_bucket
from tillscore.operators.filters import filter_not_null
from tillscore.operators.joins import skew_safe_join
from tillscore.storage.workspace import materialise

# Data this many weeks older than a store's latest week has weight 0.25. Weights never reach zero.
DECAY_WEEKS = 26

# Given this many weighted weeks of history, a store is treated as closed on any weekday with
# data in less than this share of them.
CLOSED_DAY_WEEKS = 3.5
CLOSED_DAY_SHARE = 0.05

# Prior strengths: the expected checkouts at which a store's hour-of-day or weekday factor is
# shrunk by half. Weekdays need a stronger prior because a single missing export distorts them.
HOUR_PRIOR_TXNS = 20.0
WEEKDAY_PRIOR_TXNS = 2000.0


def forecast_week(checkouts: DataFrame, week_start: date) -> DataFrame:
    """Return forecast and actual checkouts per store for the 168 hours from `week_start`.

    The forecast is the chain-wide weekly seasonality, scaled to the store's volume on days with
    exports, adjusted by store-level hour and weekday factors, and discounted by the share of days
    without exports. All history is used, with each store's recent weeks weighted most heavily.
    """
    start = lit(week_start).cast("timestamp_ntz")
    hours_ahead = time_bucket(col("completed_at"), HOUR) - time_bucket(start, HOUR)
    hourly_df = materialise(
        filter_not_null(checkouts, "completed_at")
        .filter(hours_ahead < HOURS_PER_WEEK)
        .groupBy("store_id", hours_ahead.alias("ahead"))
        .agg(count("*").alias("txns")),
        "hourly-checkouts",
    )
    hour_offset = col("ahead")
    week = floor(hour_offset / HOURS_PER_WEEK)
    stores_df = (
        hourly_df.filter(hour_offset < 0)
        .groupBy("store_id")
        .agg(F.max(week).alias("latest_week"))
    )
    weight = F.pow(1 + (col("latest_week") - week) / DECAY_WEEKS, -2)
    history_df = skew_safe_join(
        hourly_df.filter(hour_offset < 0), stores_df, ["store_id"]
    ).withColumn("weight", weight)
    slots = explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    horizon_df = stores_df.select("store_id", slots.alias("slot"))
    actuals_df = hourly_df.filter(hour_offset >= 0).toDF(
        "store_id", "slot", "actual_txns"
    )
    return (
        _with_forecast(horizon_df, history_df)
        .join(actuals_df, ["store_id", "slot"], "left")
        .select(
            "store_id",
            (start + col("slot") * interval(HOUR)).alias("hour_start"),
            "actual_txns",
            "forecast_txns",
        )
        .fillna(0)
    )


def _with_forecast(horizon_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add `forecast_txns`. Each window partition holds at most one store's 168 hourly rows."""
    weekday = floor(col("slot") / 24).alias("weekday")
    history_df = history_df.withColumn("slot", pmod("ahead", lit(HOURS_PER_WEEK)))
    weighted_txns = F.sum(col("txns") * col("weight"))
    observed_df = history_df.groupBy("store_id", "slot").agg(
        weighted_txns.alias("seen")
    )
    days_df = history_df.select(
        "store_id", weekday, floor(col("ahead") / 24), "weight"
    ).distinct()
    day_counts_df = days_df.groupBy("store_id", "weekday").agg(
        F.sum("weight").alias("days_seen")
    )
    # Safe to broadcast: at most 168 rows.
    seasonality_df = broadcast(
        history_df.groupBy("slot").agg(weighted_txns.alias("rhythm"))
    )
    hourly_df = (
        horizon_df.select("*", weekday)
        .join(observed_df, ["store_id", "slot"], "left")
        .join(day_counts_df, ["store_id", "weekday"], "left")
        .join(seasonality_df, "slot", "left")
        .fillna(0)
    )

    store_window = Window.partitionBy("store_id")
    scale = try_divide(
        F.sum("seen").over(store_window),
        F.sum(col("rhythm") * col("days_seen")).over(store_window),
    )
    hourly_df = hourly_df.withColumn("usual", col("rhythm") * scale)

    def seasonal_factor(period: Column, prior: float) -> Column:
        period_window = Window.partitionBy("store_id", period)
        expected = F.sum(col("usual") * col("days_seen")).over(period_window)
        return (F.sum("seen").over(period_window) + prior) / (expected + prior)

    hourly_df = hourly_df.withColumn(
        "weeks_seen", F.max("days_seen").over(store_window)
    )
    is_trading_day = col("days_seen") >= CLOSED_DAY_SHARE * col("weeks_seen")
    export_coverage = avg(when(is_trading_day, col("days_seen"))).over(
        store_window
    ) / col("weeks_seen")
    forecast = (
        col("usual")
        * seasonal_factor(col("slot") % 24, HOUR_PRIOR_TXNS)
        * seasonal_factor(col("weekday"), WEEKDAY_PRIOR_TXNS)
        * export_coverage
    )
    is_closed = ~is_trading_day & (col("weeks_seen") >= CLOSED_DAY_WEEKS)
    return hourly_df.withColumn(
        "forecast_txns", when(is_closed, 0.0).otherwise(forecast)
    )
