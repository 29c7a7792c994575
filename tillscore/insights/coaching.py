"""Follow-up analyses for the scorecard's coaching recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lag,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillscore.functions.cells import UNKNOWN_STAFF
from tillscore.functions.clock import MINUTE, to_calendar_date, interval
from tillscore.functions.tiers import (
    ACQUISITION_TIERS,
    SPEED_TIERS,
    colour,
    recommendation,
)
from tillscore.operators.dayparts import OVERALL, PEAK
from tillscore.operators.filters import (
    apply_channel_rules,
    filter_signup_lines,
    filter_not_null,
)
from tillscore.operators.former_staff import drop_former_staff
from tillscore.operators.grids import expand_grid
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.ordering import running_total
from tillscore.operators.scoring import Scorecards, join_signups, score
from tillscore.operators.sequences import (
    WORKER_KEYS,
    group_by_consecutive_dates,
    merge_partial_shifts,
    build_partial_shifts,
)
from tillscore.operators.signups import count_signups
from tillscore.operators.speed import reportable_totals, totals_agg_exprs
from tillscore.operators.tuning import with_columns_no_pushdown
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

RECENT_DAYS = 14

# Thresholds for a significant change: a fraction of the earlier mean checkout time, and a z-score
# for the sign-up rate.
TIME_CHANGE_THRESHOLD = 0.05
RATE_Z_THRESHOLD = 1.64

# The first week of an improvement plan plus two more weeks without a change.
WEEKS_BEFORE_ESCALATION = 3

LEARNER_CODES = ("improve_both", "improvement_plan")

# A fee can be recorded up to this long before a shift's first checkout ends, or after its last.
SHIFT_MARGIN_SECONDS = 30 * MINUTE


def build_progress_report(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Classify each staff member's last two weeks as "up", "down" or "flat" versus earlier data.

    Speed and sign-ups each score +1 or -1 for a significant change, and the sum sets the result.
    The result is "flat" if either period has fewer than `settings.min_txns` checkouts.
    """
    day = to_calendar_date(col("completed_at")).alias("day")
    daily_totals = materialise(
        reportable_totals(checkouts, former_staff, [day], settings), "daily-totals"
    )
    return build_progress_from_totals(daily_totals, fee_lines, settings)


def build_progress_from_totals(
    daily_totals: DataFrame,
    fee_lines: DataFrame,
    settings: ReportSettings = DEFAULTS,
    former_staff: DataFrame | None = None,
) -> DataFrame:
    """Like `build_progress_report`, but from totals per `day` with the channel rules applied."""
    last_days = daily_totals.groupBy("staff").agg(F.max("day").alias("day"))
    current_staff = drop_former_staff(last_days, former_staff)
    last_day = lit(current_staff.agg(F.max("day")).first()[0]).cast("date")
    is_recent = datediff(last_day, "day") < RECENT_DAYS
    periods = {"recent": is_recent, "earlier": ~is_recent}

    def sum_for_period(column: str, period: str) -> Column:
        return F.sum(when(periods[period], col(column)).otherwise(0))

    speed = daily_totals.groupBy("staff").agg(
        *(sum_for_period("txns", period).alias(f"{period}_txns") for period in periods),
        *(
            try_divide(
                sum_for_period("total_seconds", period),
                sum_for_period("timed_txns", period),
            ).alias(f"{period}_avg_seconds")
            for period in periods
        ),
    )
    signups = (
        filter_signup_lines(fee_lines)
        .withColumn("day", to_calendar_date(col("fee_at")))
        .groupBy("staff", "receipt_id")
        .agg(
            *(bool_or(in_period).alias(period) for period, in_period in periods.items())
        )
        .groupBy("staff")
        .agg(*(count_if(period).alias(f"{period}_signups") for period in periods))
    )
    metrics = speed.join(signups, "staff", "left").fillna(
        0, ["recent_signups", "earlier_signups"]
    )
    return drop_former_staff(metrics, former_staff).withColumn(
        "progress", _classify_progress(settings)
    )


def _classify_progress(settings: ReportSettings) -> Column:
    seconds_saved = col("earlier_avg_seconds") - col("recent_avg_seconds")
    speed_score = _score_change(
        seconds_saved, TIME_CHANGE_THRESHOLD * F.abs("earlier_avg_seconds")
    )

    # If the rate is unchanged, the recent period's expected share of sign-ups equals its share of
    # checkouts.
    recent_share = try_divide("recent_txns", col("recent_txns") + col("earlier_txns"))
    expected_signups = (col("recent_signups") + col("earlier_signups")) * recent_share
    standard_error = sqrt(expected_signups * (1 - recent_share))
    signup_score = _score_change(
        col("recent_signups") - expected_signups, RATE_Z_THRESHOLD * standard_error
    )

    total_score = speed_score + signup_score
    return (
        when(least("recent_txns", "earlier_txns") < settings.min_txns, "flat")
        .when(total_score > 0, "up")
        .when(total_score < 0, "down")
        .otherwise("flat")
    )


def _score_change(improvement: Column, threshold: Column) -> Column:
    return (
        when(improvement > threshold, 1).when(improvement < -threshold, -1).otherwise(0)
    )


def find_improvement_plan_streaks(weekly_scorecards: DataFrame) -> DataFrame:
    """Return each streak of consecutive weeks that a staff member spent on the improvement plan."""
    latest_week = weekly_scorecards.agg(F.max("week_start")).scalar()
    plan_weeks = weekly_scorecards.filter(col("recommendation") == "improvement_plan")
    return (
        group_by_consecutive_dates(plan_weeks, ["staff"], "week_start", step_days=7)
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").cast("int").alias("week_count"),
            F.sum("txns").alias("txns"),
        )
        .drop("run")
        .withColumn("still_open", col("last_week") == latest_week)
        .withColumn("escalate", col("week_count") >= WEEKS_BEFORE_ESCALATION)
    )


def assign_mentors(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Assign learners to mentors round-robin within each home store.

    The learner with the lowest sign-up rate is paired with the mentor with the highest.
    """
    home_store = min_by("store_id", struct(-col("txns"), "store_id"))
    speed = (
        reportable_totals(checkouts, former_staff, ["store_id"], settings)
        .groupBy("staff")
        .agg(home_store.alias("store_id"), *totals_agg_exprs())
    )
    scorecards = score(join_signups(speed, count_signups(fee_lines)), settings)

    is_mentor = col("recommendation") == "mentor"
    scored_df = with_columns_no_pushdown(
        scorecards.rows, {"recommendation": col("recommendation")}
    )
    participants = scored_df.filter(
        (col("staff") != UNKNOWN_STAFF)
        & col("recommendation").isin("mentor", *LEARNER_CODES)
    ).select(
        "staff", "store_id", "recommendation", "per_100", is_mentor.alias("is_mentor")
    )
    sort_key = when(is_mentor, -col("per_100")).otherwise(col("per_100"))
    ranked_df = running_total(
        participants, ["store_id", "is_mentor"], [sort_key, "staff"], lit(1)
    )

    mentors = ranked_df.filter("is_mentor")
    mentor_counts = mentors.groupBy("store_id").agg(count("*").alias("mentors"))
    mentor_lookup = mentors.select("store_id", "preceding", "staff").toDF(
        "store_id", "seat", "mentor"
    )
    learners = skew_safe_join(
        ranked_df.filter("NOT is_mentor"), mentor_counts, ["store_id"]
    ).withColumn("seat", col("preceding") % col("mentors"))
    return skew_safe_join(learners, mentor_lookup, ["store_id", "seat"]).select(
        "staff", "store_id", "recommendation", "mentor"
    )


def count_signups_per_shift(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count checkouts and sign-ups per shift, with the change in sign-ups from the previous shift.

    The join key includes the date as well as the worker, so each fee is range-checked only against
    that day's few shifts.
    """
    all_shifts = merge_partial_shifts(
        build_partial_shifts(apply_channel_rules(checkouts, settings), settings)
    )
    shifts = materialise(
        drop_former_staff(all_shifts, former_staff).drop("within_target"), "shifts"
    )

    range_start = col("shift_start") - interval(SHIFT_MARGIN_SECONDS)
    range_end = col("shift_end") + interval(SHIFT_MARGIN_SECONDS)
    shift_days = sequence(
        unix_date(to_calendar_date(range_start)), unix_date(to_calendar_date(range_end))
    )
    fees = filter_not_null(filter_signup_lines(fee_lines), "fee_at").select(
        *WORKER_KEYS,
        "receipt_id",
        "fee_at",
        unix_date(to_calendar_date(col("fee_at"))).alias("day"),
    )
    signups = (
        skew_safe_join(
            fees,
            shifts.withColumn("day", explode(shift_days)),
            [*WORKER_KEYS, "day"],
            "inner",
        )
        .filter(col("fee_at").between(range_start, range_end))
        .groupBy(*WORKER_KEYS, "shift_start")
        .agg(count_distinct("receipt_id").alias("signups"))
    )
    previous_signups = lag("signups").over(
        Window.partitionBy(*WORKER_KEYS).orderBy("shift_start")
    )
    return (
        shifts.join(signups, [*WORKER_KEYS, "shift_start"], "left")
        .fillna({"signups": 0})
        .withColumn("signups_change", col("signups") - previous_signups)
    )


def build_tier_grid(scorecards: Scorecards) -> DataFrame:
    """Count staff, checkouts and sign-ups for every report and tier pair, zero-filling gaps."""
    grid_keys = ["report", "speed_tier", "acq_tier"]
    tiers = col("speed_tier"), col("acq_tier")
    grid = expand_grid(
        scorecards.rows.sparkSession.range(1),
        report=(OVERALL, PEAK),
        speed_tier=SPEED_TIERS,
        acq_tier=ACQUISITION_TIERS,
    ).select(
        *grid_keys,
        recommendation(*tiers).alias("recommendation"),
        colour(*tiers).alias("colour"),
    )
    tier_totals = scorecards.rows.groupBy(*grid_keys).agg(
        count("*").alias("staff_count"),
        F.sum("txns").alias("txns"),
        F.sum("acquisitions").alias("acquisitions"),
    )
    return grid.join(tier_totals, grid_keys, "left").fillna(0)
