"""Individual report steps, for tracing how a metric or tier was derived.

Each query takes a SparkSession and the directory of landed tables, and returns one step's output
alongside its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from tillscore.functions.cells import to_number, to_staff, to_wall_clock
from tillscore.functions.channels import ORDER_COLUMNS
from tillscore.functions.metrics import percent
from tillscore.functions.names import name_key
from tillscore.operators import filters
from tillscore.operators.dayparts import OVERALL, PEAK
from tillscore.operators.former_staff import former_staff_spellings
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.ordering import with_row_number
from tillscore.operators.scoring import REPORT_COLUMNS, Scorecards, filter_eligible
from tillscore.operators.signups import signup_report
from tillscore.operators.speed import (
    TOTALS_COLUMNS,
    reportable_totals,
    with_speed_metrics,
)
from tillscore.plans import sheets
from tillscore.plans.scorecards import OVERALL_ONLY, build_scorecards
from tillscore.settings import DEFAULTS
from tillscore.sources.inputs import load_fee_lines
from tillscore.sources.landed import LandedTables

_CHECKOUT = ("receipt_id", "store_id", "staff")
_FEE_LINE = (*_CHECKOUT, "fee_name", "fee_at", "cash_value")


# Parsing


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout's raw duration and its parsed numeric value."""
    return _select_raw_and_parsed(
        spark, data_dir, "transaction_time", minutes=to_number
    )


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout's raw completion time and its parsed timestamp."""
    return _select_raw_and_parsed(
        spark, data_dir, "transaction_completed", completed_at=to_wall_clock
    )


def parsed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout's raw staff name and the cleaned name used for grouping."""
    return _select_raw_and_parsed(spark, data_dir, "transaction_by", staff=to_staff)


def checkout_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout's duration in minutes and in seconds."""
    return LandedTables(spark, data_dir).checkouts.select(
        *_CHECKOUT, "minutes", "seconds"
    )


def checkout_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each checkout's completion time and hour of day."""
    return LandedTables(spark, data_dir).checkouts.select(
        *_CHECKOUT, "completed_at", "hour_of_day"
    )


def listed_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name on the former-staff list with its normalised join key."""
    former_staff = LandedTables(spark, data_dir).former_staff
    return former_staff.select(
        "staff_name", name_key(col("staff_name")).alias("name_key")
    )


# Filtering


def checkouts_without_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkouts with only the delivery filter applied."""
    checkouts = LandedTables(spark, data_dir).checkouts
    return filters.drop_deliveries(checkouts).select(*_CHECKOUT, *ORDER_COLUMNS)


def checkouts_without_non_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkouts with only the non-stop filter applied."""
    checkouts = LandedTables(spark, data_dir).checkouts
    return filters.drop_non_stop_orders(checkouts).select(*_CHECKOUT, *ORDER_COLUMNS)


def checkouts_after_channel_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkouts that pass all three channel rules, including those by former staff."""
    checkouts = LandedTables(spark, data_dir).checkouts
    return filters.apply_channel_rules(checkouts).select(*_CHECKOUT, *ORDER_COLUMNS)


def peak_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkouts completed in peak hours, with no other filter applied."""
    checkouts = LandedTables(spark, data_dir).checkouts
    peak_rows = filters.filter_by_hours(checkouts, "completed_at", DEFAULTS.peak_hours)
    return peak_rows.select(*_CHECKOUT, "completed_at")


def programme_fee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fee lines that are loyalty sign-ups."""
    return filters.filter_programme_lines(
        LandedTables(spark, data_dir).fee_lines
    ).select(*_FEE_LINE)


def rows_of_current_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of checkouts and fee lines, excluding former staff."""
    checkouts, fee_lines, former_staff = LandedTables(spark, data_dir).exports
    rows = checkouts.select(lit("checkouts").alias("source_table"), *_CHECKOUT).union(
        fee_lines.select(lit("fee_lines"), *_CHECKOUT)
    )
    excluded_names = former_staff_spellings(rows, former_staff)
    return skew_safe_join(rows, excluded_names, ["staff"], "left_anti").select(
        *rows.columns
    )


# Per-staff aggregation


def mean_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkout count, timed checkout count and mean duration for current staff."""
    return _load_speed_metrics(spark, data_dir).select(
        "staff", "txns", "timed_txns", "avg_seconds"
    )


def displayed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mean duration and its display text, floored to whole seconds."""
    return _load_speed_metrics(spark, data_dir).select(
        "staff", "avg_seconds", "avg_mmss"
    )


def target_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded percentage of checkouts within target per staff member."""
    return _load_speed_metrics(spark, data_dir).select(
        "staff", "txns", "within_target", _within_target_pct()
    )


def signups_of_everyone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-ups, fee total and first and last sign-up time for current and former staff."""
    return signup_report(LandedTables(spark, data_dir).fee_lines, former_staff=None)


def receipts_in_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct receipts with any fee or donation in peak hours, per staff name."""
    fee_lines = LandedTables(spark, data_dir).fee_lines
    peak_rows = filters.filter_by_hours(fee_lines, "fee_at", DEFAULTS.peak_hours)
    return peak_rows.groupBy("staff").agg(
        count_distinct("receipt_id").alias("receipts")
    )


def overall_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed totals and sign-up counts from which the overall scorecard is derived."""
    return _build_overall_scorecards(spark, data_dir).rows.select(
        "staff", *TOTALS_COLUMNS, "acquisitions"
    )


def peak_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed totals and sign-up counts for peak hours."""
    peak_rows = _build_overall_and_peak_scorecards(spark, data_dir).rows.filter(
        col("report") == PEAK
    )
    return peak_rows.select("staff", *TOTALS_COLUMNS, "acquisitions")


def staff_without_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff with no matching sign-ups, whose count defaults to 0."""
    unmatched = _build_overall_scorecards(spark, data_dir).rows.filter(
        col("acquisitions") == 0
    )
    return unmatched.select("staff", "txns", "acquisitions")


# Rates and tiers


def signups_per_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's sign-ups per 100 checkouts."""
    return _build_overall_scorecards(spark, data_dir).rows.select(
        "staff", "txns", "acquisitions", "per_100"
    )


def conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's conversion rate (sign-ups per checkout)."""
    return _build_overall_scorecards(spark, data_dir).rows.select(
        "staff", "txns", "acquisitions", "conversion"
    )


def rounded_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the within-target percentage and sign-up rate before and after rounding."""
    rate = (col("acquisitions") / col("txns")).alias("rate")
    return _build_overall_scorecards(spark, data_dir).rows.select(
        "staff",
        _within_target_pct(),
        "pct_within_target",
        rate,
        "per_100",
        "conversion",
    )


def threshold_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible staff whose sign-up rates determine the thresholds."""
    return filter_eligible(_build_overall_scorecards(spark, data_dir).rows).select(
        "staff", "txns", "per_100"
    )


def thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper quartiles of the sign-up rate among eligible staff."""
    return _build_overall_scorecards(spark, data_dir).thresholds


def rates_beside_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overall and peak sign-up rate with the overall thresholds applied to it."""
    return _build_overall_and_peak_scorecards(spark, data_dir).rows.select(
        "report", "staff", "per_100", "p25", "p75"
    )


def speed_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each speed tier with the three unrounded metrics that determine it."""
    return _load_speed_metrics(spark, data_dir).select(
        "staff", "txns", "avg_seconds", _within_target_pct(), "speed_tier"
    )


def acquisition_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acquisition tier with the rate and thresholds that determine it."""
    return _build_overall_scorecards(spark, data_dir).rows.select(
        "staff", "per_100", "p25", "p75", "acq_tier"
    )


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coaching recommendation with the two tiers that determine it."""
    rows = _build_overall_scorecards(spark, data_dir).rows
    return rows.select("staff", "speed_tier", "acq_tier", "recommendation")


def reports_without_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both reports and their thresholds when no fee source is provided."""
    tables = LandedTables(spark, data_dir)
    empty_fee_lines = load_fee_lines(spark, None).rows
    return build_scorecards(
        tables.checkouts, empty_fee_lines, tables.former_staff
    ).all_reports()


# Presentation


def published_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both reports projected to the ten published columns."""
    return _build_overall_and_peak_scorecards(spark, data_dir).rows.select(
        "report", *REPORT_COLUMNS
    )


def sheet_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's row number on the overall sheet, with its sort keys."""
    sort_key_rows = _build_overall_scorecards(spark, data_dir).rows.select(
        "speed_tier", "per_100", "staff"
    )
    return with_row_number(sort_key_rows, sheets.sheet_sort_keys(), "sheet_row")


def displayed_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display text for each staff member's three rounded metrics."""
    formatted = sheets.with_display_text(
        _build_overall_scorecards(spark, data_dir).rows
    )
    return formatted.select("staff", "pct_text", "per_100_text", "conversion_text")


def row_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row colour with the two tiers that determine it."""
    formatted = sheets.with_display_text(
        _build_overall_scorecards(spark, data_dir).rows
    )
    return formatted.select("staff", "speed_tier", "acq_tier", "colour")


def both_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the overall and peak one-sheets from a single run."""
    cards = _build_overall_and_peak_scorecards(spark, data_dir)
    overall, peak = (
        sheets.build_one_sheet(cards.report(name)).select(
            lit(name).alias("report"), "*"
        )
        for name in (OVERALL, PEAK)
    )
    return overall.union(peak)


def _select_raw_and_parsed(
    spark: SparkSession, data_dir: str, cell: str, **parsers
) -> DataFrame:
    parsed_cols = (parse(col(cell)).alias(name) for name, parse in parsers.items())
    return (
        LandedTables(spark, data_dir)
        .raw("checkouts")
        .select("store_id", cell, *parsed_cols)
    )


def _within_target_pct() -> Column:
    return percent(col("within_target"), col("txns")).alias("share")


def _load_speed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = LandedTables(spark, data_dir)
    return with_speed_metrics(reportable_totals(tables.checkouts, tables.former_staff))


def _build_overall_scorecards(spark: SparkSession, data_dir: str) -> Scorecards:
    return build_scorecards(
        *LandedTables(spark, data_dir).exports, dayparts=OVERALL_ONLY
    )


def _build_overall_and_peak_scorecards(
    spark: SparkSession, data_dir: str
) -> Scorecards:
    return build_scorecards(*LandedTables(spark, data_dir).exports)
