"""Scorecards comparing checkout speed and loyalty sign-ups per staff member.

Each plan aggregates the checkouts once and the fee lines once. All downstream steps, from
excluding former staff to assigning tiers, operate on one row per staff member and report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from tillscore.functions.channels import ORDER_COLUMNS
from tillscore.functions.clock import to_calendar_date, to_week_start
from tillscore.operators.dayparts import (
    PEAK,
    Dayparts,
    count_signups_per_report,
    speed_per_report,
)
from tillscore.operators.filters import (
    aggregate_in_store_if_any,
    apply_channel_rules,
    filter_counter_checkouts,
    keep_in_store_if_any,
    filter_programme_lines,
    filter_not_null,
)
from tillscore.operators.former_staff import drop_former_staff, with_name_key
from tillscore.operators.scoring import Scorecards, join_signups, score
from tillscore.operators.signups import count_signups
from tillscore.operators.speed import (
    with_row_totals,
    reportable_totals,
    speed_totals,
    totals_agg_exprs,
)
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

OVERALL_ONLY: Dayparts = {}


def build_scorecards(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
    dayparts: Dayparts | None = None,
) -> Scorecards:
    """Build the overall report and one report per daypart (peak hours only by default)."""
    totals = with_row_totals(filter_counter_checkouts(checkouts, settings), settings)
    return scorecards_from_totals(totals, fee_lines, former_staff, settings, dayparts)


def report_totals(
    checkouts: DataFrame, keys: Sequence[str] = (), settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Pre-aggregate checkouts into totals reusable for any dayparts or former-staff list.

    Each checkout is aggregated at two grains: by `hour_of_day` for the scorecards, and by `day`
    (flagged `is_daily`) for recent progress.
    """
    is_daily = col("is_daily")
    exploded_checkouts = (
        filter_counter_checkouts(checkouts, settings)
        .withColumn("is_daily", explode(lit([False, True])))
        .withColumn("hour_of_day", when(~is_daily, col("hour_of_day")))
        .withColumn("day", when(is_daily, to_calendar_date(col("completed_at"))))
    )
    keys = [*keys, "staff", "is_in_store", "is_daily", "hour_of_day", "day"]
    return speed_totals(exploded_checkouts, keys, settings)


def scorecards_from_totals(
    totals: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
    dayparts: Dayparts | None = None,
) -> Scorecards:
    """Build the same reports as `build_scorecards` from totals pre-aggregated by hour of day."""
    dayparts = _resolve_dayparts(dayparts, settings)
    aggregate_per_report = partial(speed_per_report, dayparts=dayparts)
    speed = aggregate_in_store_if_any(totals, ["staff"], aggregate_per_report)
    signups = count_signups_per_report(fee_lines, ["staff"], dayparts, settings)
    return _score_current_staff(speed, signups, former_staff, settings)


def build_store_scorecards(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
    dayparts: Dayparts | None = None,
) -> Scorecards:
    """Build reports and thresholds for each store independently, using only its own data."""
    dayparts = _resolve_dayparts(dayparts, settings)
    keys = ["store_id", "staff"]
    totals = with_row_totals(filter_counter_checkouts(checkouts, settings), settings)
    speed_by_channel = materialise(
        speed_per_report(totals, [*keys, "is_in_store"], dayparts), "totals"
    )
    speed = keep_in_store_if_any(speed_by_channel, ["store_id"])
    signups = count_signups_per_report(fee_lines, keys, dayparts, settings)
    return _score_current_staff(speed, signups, former_staff, settings, ["store_id"])


def build_weekly_scorecards(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
) -> Scorecards:
    """Build the overall report for each Monday-to-Sunday week, using per-week thresholds."""
    dated_checkouts = filter_not_null(
        apply_channel_rules(checkouts, settings), "completed_at"
    )
    checkout_week, fee_week = (
        to_week_start(col(time_col)).alias("week_start")
        for time_col in ("completed_at", "fee_at")
    )
    speed = speed_totals(dated_checkouts, [checkout_week, "staff"], settings)
    signups = count_signups(filter_not_null(fee_lines, "fee_at"), [fee_week, "staff"])
    return _score_current_staff(speed, signups, former_staff, settings, ["week_start"])


def build_programme_peak_scorecards(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
) -> Scorecards:
    """Build reports that count only programme fees as peak sign-ups.

    `other_receipts` is the number of additional receipts that counting all fees would include.
    """
    cards = build_scorecards(
        checkouts, fee_lines, former_staff, replace(settings, peak_fees="programme")
    )
    all_fee_counts = count_signups_per_report(
        fee_lines,
        ["staff"],
        {PEAK: settings.peak_hours},
        replace(settings, peak_fees="all"),
    ).withColumnRenamed("acquisitions", "receipts")
    rows = cards.rows.join(all_fee_counts, ["staff", "report"], "left").withColumn(
        "other_receipts", coalesce("receipts", lit(0)) - col("acquisitions")
    )
    return replace(cards, rows=rows)


def build_merged_name_scorecards(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
) -> Scorecards:
    """Build the overall report grouped by name key; `spellings` counts the merged variants."""
    staff_key = col("name_key").alias("staff")
    speed = (
        with_name_key(reportable_totals(checkouts, former_staff, settings=settings))
        .groupBy(staff_key)
        .agg(*totals_agg_exprs(), count("*").alias("spellings"))
    )
    signups = count_signups(
        with_name_key(filter_programme_lines(fee_lines)), [staff_key]
    )
    return score(join_signups(speed, signups), settings)


def build_deduplicated_scorecards(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None = None,
    settings: ReportSettings = DEFAULTS,
) -> Scorecards:
    """Build the overall report from deduplicated checkouts; `repeats_removed` counts duplicates.

    Identical rows with a null `receipt_id` may be distinct sales, so they are all kept.
    """
    dedup_keys = [
        "receipt_id",
        "store_id",
        "staff",
        "seconds",
        "completed_at",
        *ORDER_COLUMNS,
    ]
    row_count = col("count")
    dedup_count = when(col("receipt_id").isNull(), row_count).otherwise(1)
    checkout_counts = (
        apply_channel_rules(checkouts, settings).groupBy(*dedup_keys).count()
    )
    speed = (
        with_row_totals(checkout_counts, settings)
        .groupBy("staff")
        .agg(
            *totals_agg_exprs(weight=dedup_count),
            F.sum(row_count - dedup_count).alias("repeats_removed"),
        )
    )
    return _score_current_staff(speed, count_signups(fee_lines), former_staff, settings)


def _resolve_dayparts(dayparts: Dayparts | None, settings: ReportSettings) -> Dayparts:
    return {PEAK: settings.peak_hours} if dayparts is None else dayparts


def _score_current_staff(
    speed: DataFrame,
    signups: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings,
    scope: Sequence[str] = (),
) -> Scorecards:
    return score(
        drop_former_staff(join_signups(speed, signups), former_staff), settings, scope
    )
