"""Data quality audit queries. Each takes a SparkSession and the directory of landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillscore.audits import cells, coverage, credit, durations, names, reuploads
from tillscore.sources.landed import LandedTables
from tillscore.storage.publication import Dataset, publish
from tillscore.storage.workspace import new_scratch_path


def validate_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count invalid cells per store and column, and publish unparseable rows for review."""
    tables = LandedTables(spark, data_dir)
    raw_tables = {table: tables.raw(table) for table in cells.CHECKED_COLUMNS}
    invalid_datasets = {
        table: Dataset(cells.get_invalid_rows(df, table))
        for table, df in raw_tables.items()
    }
    publication = publish(
        spark, out_dir or new_scratch_path(spark, "review"), invalid_datasets
    )
    counts = (
        cells.count_invalid_cells(df, publication.read(table), table)
        for table, df in raw_tables.items()
    )
    return reduce(DataFrame.union, counts)


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's checkouts by drop reason or, for retained rows, by time period."""
    tables = LandedTables(spark, data_dir)
    return coverage.count_checkout_outcomes(tables.checkouts, tables.former_staff)


def missing_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with fees but no checkouts, which inflate a store's sign-up rates."""
    tables = LandedTables(spark, data_dir)
    return coverage.find_checkout_date_gaps(tables.checkouts, tables.fee_lines)


def fee_export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of fee exports that have lines in common."""
    return coverage.find_overlapping_fee_exports(
        LandedTables(spark, data_dir).fee_lines
    )


def exclusion_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows excluded by each entry in the former staff list."""
    return names.audit_exclusion_list(*LandedTables(spark, data_dir).exports)


def near_miss_former_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely former staff who are still reported because a name or list entry is misspelt."""
    return names.fuzzy_match_former_staff(*LandedTables(spark, data_dir).exports)


def staff_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group name spellings that likely refer to the same person."""
    tables = LandedTables(spark, data_dir)
    return names.build_alias_groups(tables.checkouts, tables.fee_lines)


def uncredited_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sign-ups that are not attributed to any scorecard, with the likely cause."""
    return credit.find_signups_without_scorecard(*LandedTables(spark, data_dir).exports)


def signup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the staff member credited with each sign-up also processed its checkout."""
    return credit.reconcile_signups(*LandedTables(spark, data_dir).exports)


def overlapping_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared logins from concurrent checkouts under the same staff name."""
    return durations.count_concurrent_checkouts(LandedTables(spark, data_dir).checkouts)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how non-positive and unusually long durations affect each staff member's mean."""
    tables = LandedTables(spark, data_dir)
    return durations.summarize_duration_outliers(tables.checkouts, tables.former_staff)


def reupload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each re-uploaded transaction export against its previous version to detect data loss."""
    return reuploads.compare_reuploads(
        LandedTables(spark, data_dir).raw("checkout_files")
    )
