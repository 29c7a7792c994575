"""Streaming jobs for the staff checkout speed report and per-store slowdown alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from tillscore.functions.channels import is_in_store
from tillscore.functions.clock import to_week_start
from tillscore.functions.metrics import TOLERANCE
from tillscore.operators.filters import filter_counter_checkouts, filter_not_null
from tillscore.operators.joins import upsert
from tillscore.operators.speed import (
    mean_duration,
    speed_report_from_totals,
    speed_totals,
)
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.stored_table import StoredTable
from tillscore.storage.workspace import materialise
from tillscore.streaming.arrivals import process_available_batches

ALERT_WINDOW_DURATION = "1 hour"
ALERT_SLIDE_DURATION = "30 minutes"
MIN_ALERT_TXNS = 10

_SPEED_SCHEMA = (
    "staff string, txns bigint, avg_seconds double, avg_mmss string, pct_within_target double, "
    "speed_tier string"
)
_ALERT_SCHEMA = (
    "store_id bigint, window_start timestamp_ntz, txns bigint, within_target bigint, "
    "avg_seconds double, week_start date"
)


def update_speed_report(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    job_dir: str,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Update the speed report incrementally, without reprocessing old checkouts.

    The streaming state holds two rows of totals per staff member: in-store and other. Both are
    needed because the first in-store sale retroactively excludes all other order types.
    """
    report_table = StoredTable(
        checkouts.sparkSession, f"{job_dir}/speed", _SPEED_SCHEMA
    )

    def overwrite_report(batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialise(batch_df, "totals")
        report_table.replace(
            speed_report_from_totals(batch_df, former_staff, settings), batch_id
        )

    counter_checkouts = filter_counter_checkouts(checkouts, settings)
    totals = speed_totals(counter_checkouts, ["staff", "is_in_store"], settings)
    process_available_batches(totals, job_dir, overwrite_report, "complete")
    return report_table.read()


def update_slowdown_alerts(
    checkouts: DataFrame, job_dir: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Maintain a table of one-hour sliding windows in which a store's in-store speed tier is Red.

    Late-arriving rows can update or delete an existing alert.
    """
    alerts_table = StoredTable(
        checkouts.sparkSession, f"{job_dir}/alerts", _ALERT_SCHEMA, "week_start"
    )
    in_store_checkouts = filter_not_null(
        checkouts.filter(is_in_store(settings)), "completed_at"
    )
    sliding_window = window("completed_at", ALERT_WINDOW_DURATION, ALERT_SLIDE_DURATION)
    busy_windows = (
        speed_totals(in_store_checkouts, ["store_id", sliding_window], settings)
        .filter(col("txns") >= MIN_ALERT_TXNS)
        .withColumns(
            {"window_start": col("window.start"), "avg_seconds": mean_duration()}
        )
        .withColumn("week_start", to_week_start(col("window_start")))
        .select(*alerts_table.columns)
    )
    is_red = (col("within_target") * 100 < col("txns") * settings.yellow_share) & (
        col("avg_seconds") > settings.yellow_mean + TOLERANCE
    )

    def upsert_alerts(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return upsert(existing_df, updates_df, ["store_id", "window_start"]).filter(
            is_red
        )

    process_available_batches(
        busy_windows,
        job_dir,
        lambda batch_df, batch_id: alerts_table.merge(
            batch_df, upsert_alerts, batch_id
        ),
        "update",
    )
    return alerts_table.read().drop("week_start")
