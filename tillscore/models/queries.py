"""Model entry points. Each query takes a SparkSession and the directory of landed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscore.models import (
    checkout_models,
    confidence,
    demand,
    segments,
    smoothing,
    speed,
)
from tillscore.operators.scoring import filter_eligible
from tillscore.plans.queries import overall_scorecard
from tillscore.sources.landed import LandedTables


def adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean checkout times adjusted for hour of week, so peak-hour staff compare fairly."""
    tables = LandedTables(spark, data_dir)
    return speed.adjust_for_hours(tables.checkouts, tables.former_staff)


def speed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's checkout time trend, in seconds per week."""
    tables = LandedTables(spark, data_dir)
    return speed.fit_trends(tables.checkouts, tables.former_staff)


def speed_tier_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confidence in each speed tier, to check before coaching or escalation."""
    tables = LandedTables(spark, data_dir)
    return confidence.tier_probabilities(tables.checkouts, tables.former_staff)


def smoothed_signup_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed sign-up rates, so staff with few checkouts can also be compared."""
    counts_df = overall_scorecard(spark, data_dir).select(
        "staff", "txns", "acquisitions"
    )
    return smoothing.smooth_rates(counts_df)


def staff_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staff into four segments, as a cross-check on the manually defined tiers."""
    return segments.segment_staff(filter_eligible(overall_scorecard(spark, data_dir)))


def signup_propensity(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 3, 18)
) -> DataFrame:
    """Predict sign-up probability per checkout from `learn_before` on, to help target the offer."""
    return checkout_models.predict_signups(
        *LandedTables(spark, data_dir).exports, learn_before
    )


def expected_checkout_time(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 3, 18)
) -> DataFrame:
    """Return the expected and actual duration of each checkout from `learn_before` on."""
    tables = LandedTables(spark, data_dir)
    return checkout_models.predict_durations(
        tables.checkouts, tables.former_staff, learn_before
    )


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, week_start: date = date(2024, 3, 25)
) -> DataFrame:
    """Forecast a week of hourly checkouts per store, to schedule fast staff at peak times."""
    return demand.forecast_week(LandedTables(spark, data_dir).checkouts, week_start)
