"""Analytics query entry points. Each takes a SparkSession and the landed data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscore.insights import coaching, pace, signup_cost, sketches, stores, what_if
from tillscore.operators.dayparts import PEAK
from tillscore.plans.scorecards import (
    OVERALL_ONLY,
    build_scorecards,
    build_store_scorecards,
    build_weekly_scorecards,
)
from tillscore.plans.sheets import build_one_sheet
from tillscore.sources.landed import LandedTables
from tillscore.storage.publication import Dataset, publish
from tillscore.storage.workspace import new_scratch_path


def recent_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staff member's last two weeks with their earlier performance."""
    return coaching.build_progress_report(*LandedTables(spark, data_dir).exports)


def peak_sheet_with_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the peak one-sheet with each staff member's recent progress and recommendation."""
    exports = LandedTables(spark, data_dir).exports
    progress = coaching.build_progress_report(*exports).select("staff", "progress")
    return build_one_sheet(
        build_scorecards(*exports).report(PEAK).join(progress, "staff"), "progress"
    )


def escalation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of weeks on the improvement plan and flag staff due for escalation."""
    weekly_scorecards = build_weekly_scorecards(*LandedTables(spark, data_dir).exports)
    return coaching.find_improvement_plan_streaks(weekly_scorecards.report())


def mentor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a fast, high-sign-up mentor from the same store to each staff member who needs one."""
    return coaching.assign_mentors(*LandedTables(spark, data_dir).exports)


def shift_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups per shift, sessionising checkouts into shifts by inactivity gap."""
    return coaching.count_signups_per_shift(*LandedTables(spark, data_dir).exports)


def coaching_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staff who receive each coaching recommendation."""
    return coaching.build_tier_grid(
        build_scorecards(*LandedTables(spark, data_dir).exports)
    )


def peak_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staff member's peak and off-peak checkout speed."""
    tables = LandedTables(spark, data_dir)
    return pace.compare_peak_to_off_peak(tables.checkouts, tables.former_staff)


def signup_time_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seconds a sign-up adds, and each staff member's mean duration net of that cost."""
    return signup_cost.compute_time_net_of_signups(
        *LandedTables(spark, data_dir).exports
    )


def rolling_week_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day speed and tier for each staff member and day worked."""
    tables = LandedTables(spark, data_dir)
    return pace.compute_rolling_speed(tables.checkouts, tables.former_staff)


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week staff transitions between speed tiers."""
    tables = LandedTables(spark, data_dir)
    return pace.count_weekly_tier_transitions(tables.checkouts, tables.former_staff)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles per staff member, robust to outliers from tills left open."""
    tables = LandedTables(spark, data_dir)
    return pace.compute_staff_percentiles(tables.checkouts, tables.former_staff)


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate checkout volume, staffing and speed by store, weekday and hour."""
    tables = LandedTables(spark, data_dir)
    return stores.build_load_profile(tables.checkouts, tables.former_staff)


def busiest_hours_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five consecutive hours with the most checkouts in each store."""
    return stores.find_busiest_hours(LandedTables(spark, data_dir).checkouts)


def channel_speed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and speed by order type and source, for auditing the channel rules."""
    return stores.aggregate_by_channel(LandedTables(spark, data_dir).checkouts)


def store_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by sign-up rate, with their speed tier counts and top staff member."""
    scorecards = build_store_scorecards(
        *LandedTables(spark, data_dir).exports, dayparts=OVERALL_ONLY
    )
    return stores.rank_stores(scorecards.report())


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tiers and thresholds over a grid of speed targets and minimum checkout counts."""
    return what_if.sweep_settings(*LandedTables(spark, data_dir).exports)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration percentiles per store and week, per store, and chain-wide."""
    return sketches.compute_approx_percentiles(LandedTables(spark, data_dir).checkouts)


def approx_signup_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish daily sign-up summaries and use them to estimate distinct sign-ups at three grains."""
    summaries = sketches.build_daily_signup_summaries(
        LandedTables(spark, data_dir).fee_lines
    )
    out_dir = out_dir or new_scratch_path(spark, "signup-summaries")
    publication = publish(spark, out_dir, {"daily_signups": Dataset(summaries)})
    return sketches.estimate_signups(publication.read("daily_signups"))
