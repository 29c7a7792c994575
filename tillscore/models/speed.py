"""Least-squares models of staff checkout speed: hour-of-week adjustment and trends over time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    regr_slope,
    struct,
)

from tillscore.functions.clock import (
    HOURS_PER_WEEK,
    WEEK,
    to_calendar_date,
    hour_of_week,
    to_wall_seconds,
)
from tillscore.operators.filters import apply_channel_rules, filter_valid_timing
from tillscore.operators.former_staff import drop_former_staff
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

MIN_TREND_DAYS = 3


def fit_trends(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Regress duration on time per staff member, returning the slope and latest fitted value."""
    event_time = col("at")
    slope = regr_slope("seconds", event_time)
    trends_df = (
        filter_valid_timing(apply_channel_rules(checkouts, settings))
        .withColumn("at", to_wall_seconds(col("completed_at")).cast("double"))
        .groupBy("staff")
        .agg(
            count("*").alias("timed_txns"),
            (slope * WEEK).alias("seconds_per_week"),
            (avg("seconds") + slope * (F.max(event_time) - avg(event_time))).alias(
                "latest_seconds"
            ),
            count_distinct(to_calendar_date(col("completed_at"))).alias("days"),
        )
        .filter(
            (col("timed_txns") >= settings.min_txns) & (col("days") >= MIN_TREND_DAYS)
        )
    )
    return drop_former_staff(trends_df.drop("days"), former_staff)


def adjust_for_hours(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return each staff member's mean duration, both raw and adjusted for hour-of-week effects.

    Duration is modelled as a staff fixed effect plus an hour-of-week effect. Given the hour
    effects, each staff effect is a mean and can be eliminated. That leaves 168 equations
    regardless of the staff count, which are solved exactly.
    """
    hourly_df = (
        filter_valid_timing(apply_channel_rules(checkouts, settings))
        .groupBy("staff", hour_of_week(col("completed_at")).alias("hour"))
        .agg(count("*").alias("txns"), F.sum("seconds").alias("total"))
    )
    staff_df = hourly_df.groupBy("staff").agg(
        F.sum("txns").alias("timed_txns"),
        (F.sum("total") / F.sum("txns")).alias("avg_seconds"),
        collect_list(struct("hour", "txns", "total")).alias("hours"),
    )
    staff_df = materialise(drop_former_staff(staff_df, former_staff), "hours-worked")

    hour_effects = lit(_solve_hour_effects(*_build_hour_equations(staff_df)))
    total_hour_effect = aggregate(
        "hours", lit(0.0), lambda acc, x: acc + x["txns"] * hour_effects[x["hour"]]
    )
    adjusted = col("avg_seconds") - total_hour_effect / col("timed_txns")
    return staff_df.select(
        "staff", "timed_txns", "avg_seconds", adjusted.alias("adjusted_seconds")
    )


def _build_hour_equations(staff_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Build the terms of the normal equations for the hour effects.

    Returns a matrix of how strongly shared staff link each pair of hours, and each hour's sum of
    residuals from the staff means.
    """
    terms = (
        staff_df.select("hours")
        .mapInArrow(_sum_equation_terms, "place bigint, term double")
        .groupBy("place")
        .sum("term")
        .collect()
    )
    equations = np.zeros((HOURS_PER_WEEK + 1, HOURS_PER_WEEK))
    for flat_index, term in terms:
        equations.flat[flat_index] = term
    return equations[:-1], equations[-1]


def _sum_equation_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = np.zeros((HOURS_PER_WEEK + 1, HOURS_PER_WEEK))
    for batch in batches:
        hour_stats = batch["hours"].flatten()
        indices = (
            batch["hours"].value_parent_indices().to_numpy(),
            hour_stats.field("hour").to_numpy(),
        )
        txns, totals = np.zeros((2, batch.num_rows, HOURS_PER_WEEK))
        txns[indices], totals[indices] = hour_stats.field("txns"), hour_stats.field(
            "total"
        )
        shares = txns / txns.sum(axis=1, keepdims=True)
        terms[:-1] += shares.T @ txns
        terms[-1] += totals.sum(axis=0) - totals.sum(axis=1) @ shares
    flat_indices = np.flatnonzero(terms)
    yield pa.record_batch({"place": flat_indices, "term": terms.flat[flat_indices]})


def _solve_hour_effects(adjacency: np.ndarray, residual_sums: np.ndarray) -> np.ndarray:
    """Solve the normal equations for the hour effects.

    Effects are only identified up to a constant in each connected component of hours, so each
    component's weighted mean is constrained to 0.
    """
    txns = adjacency.sum(axis=1)
    connected = (adjacency > 0) | np.eye(HOURS_PER_WEEK, dtype=bool)
    for _ in range(HOURS_PER_WEEK.bit_length()):
        connected = connected @ connected
    zero_mean_constraints = connected * np.maximum(txns, 1.0)
    return np.linalg.solve(
        np.diag(txns) - adjacency + zero_mean_constraints, residual_sums
    )
