"""Backfill the stored tables from the landed history, batched by arrival date.

Each backfill takes a Spark session, the landed tables directory and an output directory, which
defaults to a scratch path. A rerun on the same output directory applies only newly landed data and
gives the same result as a full rebuild. With no new data it is a no-op.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillscore.incremental.backfill import iter_labelled_batches, get_unapplied_rows
from tillscore.incremental.daily_totals import DailyTotals
from tillscore.incremental.fee_ledger import FeeLedger
from tillscore.incremental.tier_history import TierHistory
from tillscore.incremental.upload_store import UploadStore, describe_checkout_files
from tillscore.operators.filters import apply_channel_rules, filter_counter_checkouts
from tillscore.sources.landed import LandedTables, split_by_arrival_date
from tillscore.storage.workspace import materialise, new_scratch_path

BACKFILL_BATCHES = 3

# Inclusive start and end dates of each reporting period; None means unbounded.
PERIODS = {
    "early": (None, date(2024, 2, 29)),
    "middle": (date(2024, 3, 1), date(2024, 3, 17)),
    "late": (date(2024, 3, 18), None),
    "all": (None, None),
}


def upsert_checkout_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded checkout CSVs by file path and return summary statistics for each path."""
    store = UploadStore(
        spark, out_dir or new_scratch_path(spark, "uploads"), "checkout_files"
    )
    new_uploads = store.unseen(LandedTables(spark, data_dir).raw("checkout_files"))
    for batch_df in split_by_arrival_date(new_uploads, BACKFILL_BATCHES).values():
        store.upsert(batch_df)
    return describe_checkout_files(store)


def fee_ledger_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return the fee ledger, deduplicating receipts across overlapping exports."""
    ledger = FeeLedger(spark, out_dir or new_scratch_path(spark, "fee-ledger"))
    fee_lines = get_unapplied_rows(LandedTables(spark, data_dir).fee_lines, ledger)
    for batch_df, batch_label in iter_labelled_batches(
        fee_lines, ledger, BACKFILL_BATCHES
    ):
        ledger.upsert(batch_df, batch_label)
    return ledger.read()


def daily_totals_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return daily speed totals per staff member, merging late rows by work date."""
    return _update_daily_totals(spark, data_dir, out_dir).read()


def period_speed_from_daily_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    periods: Mapping[str, tuple[date | None, date | None]] = PERIODS,
) -> DataFrame:
    """Build the speed report for each period from the stored daily totals."""
    totals = _update_daily_totals(spark, data_dir, out_dir)
    former_staff = LandedTables(spark, data_dir).former_staff
    reports = (
        totals.speed_report(start_date, end_date, former_staff).select(
            lit(name).alias("period"), "*"
        )
        for name, (start_date, end_date) in periods.items()
    )
    return reduce(DataFrame.union, reports)


def speed_tier_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update and return each staff member's speed tier history (SCD Type 2) by daily refresh."""
    history = TierHistory(spark, out_dir or new_scratch_path(spark, "tier-history"))
    tables = LandedTables(spark, data_dir)
    checkouts = get_unapplied_rows(apply_channel_rules(tables.checkouts), history)
    summary = materialise(history.summarise(checkouts), "arrivals")
    for batch_df, batch_label in iter_labelled_batches(
        summary, history, BACKFILL_BATCHES, col("txns")
    ):
        history.add_summary(batch_df, batch_label)
    return history.read(tables.former_staff)


def _update_daily_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DailyTotals:
    """Merge new checkouts into the totals, aggregating before batching to avoid repeated scans."""
    totals = DailyTotals(spark, out_dir or new_scratch_path(spark, "daily-totals"))
    checkouts = get_unapplied_rows(
        filter_counter_checkouts(LandedTables(spark, data_dir).checkouts), totals
    )
    summary = materialise(totals.summarise(checkouts), "arrivals")
    for batch_df, batch_label in iter_labelled_batches(
        summary, totals, BACKFILL_BATCHES, col("txns")
    ):
        totals.add_summary(batch_df, batch_label)
    return totals
