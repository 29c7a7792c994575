"""Publish scorecards and read published datasets back."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillscore.operators.dayparts import OVERALL, PEAK
from tillscore.operators.scoring import Scorecards, with_thresholds
from tillscore.operators.tuning import get_shuffle_partitions
from tillscore.storage.publication import Dataset, Publication, publish
from tillscore.storage.stored_table import StoredTable

THRESHOLDS = "thresholds"
STORE_REPORTS = "store_reports"

_WEEKLY_SCHEMA = (
    "week_start date, staff string, txns bigint, avg_mmss string, pct_within_target double, "
    "speed_tier string, acquisitions bigint, per_100 double, conversion double, acq_tier string, "
    "recommendation string"
)


def thresholds_with_timestamp(
    cards: Scorecards, generated_at: datetime | None = None
) -> DataFrame:
    """Return a run's thresholds with a `generated_at` column, defaulting to the current time."""
    return cards.thresholds.withColumn(
        "generated_at", lit(generated_at or datetime.now(timezone.utc))
    )


def publish_scorecards(
    cards: Scorecards,
    out_dir: str,
    file_format: str = "parquet",
    extras: Mapping[str, Dataset] | None = None,
) -> Publication:
    """Publish the overall, peak and thresholds datasets and any `extras`, replacing the last run."""
    datasets = {
        OVERALL: Dataset(cards.report(OVERALL), file_format),
        PEAK: Dataset(cards.report(PEAK), file_format),
        THRESHOLDS: Dataset(thresholds_with_timestamp(cards), file_format),
    }
    return publish(cards.rows.sparkSession, out_dir, {**datasets, **(extras or {})})


def read_scorecards(publication: Publication) -> DataFrame:
    """Read both published reports into one DataFrame, with the published thresholds on every row."""
    reports_df = _read_with_label(publication, OVERALL, "report").union(
        _read_with_label(publication, PEAK, "report")
    )
    return with_thresholds(reports_df, publication.read(THRESHOLDS))


def read_datasets(publication: Publication) -> DataFrame:
    """Return the union of the three published datasets, keyed by `dataset` and `staff`."""
    overall_df, peak_df, thresholds_df = (
        _read_with_label(publication, name, "dataset")
        for name in (OVERALL, PEAK, THRESHOLDS)
    )
    keyed_thresholds_df = thresholds_df.select(
        "dataset", lit("").alias("staff"), "p25", "p75"
    )
    return overall_df.union(peak_df).unionByName(
        keyed_thresholds_df, allowMissingColumns=True
    )


def compare_publications(old: Publication, new: Publication) -> DataFrame:
    """Classify each staff member in the old overall report as removed, retiered or unchanged."""
    old_df, new_df = (
        publication.read(OVERALL).select(
            "staff",
            col("acq_tier").alias(f"{prefix}_acq_tier"),
            col("recommendation").alias(f"{prefix}_recommendation"),
        )
        for prefix, publication in (("old", old), ("new", new))
    )
    outcome = (
        when(col("new_acq_tier").isNull(), "removed")
        .when(col("new_acq_tier") != col("old_acq_tier"), "retiered")
        .otherwise("unchanged")
    )
    return old_df.join(new_df, "staff", "left").select(
        "staff",
        outcome.alias("outcome"),
        "old_acq_tier",
        "new_acq_tier",
        "old_recommendation",
        "new_recommendation",
    )


def publish_store_reports(cards: Scorecards, out_dir: str) -> Publication:
    """Publish all store reports partitioned by `store_id`, so each can be read independently."""
    reports_df = _range_partition_by_store(cards.all_reports(), "staff")
    dataset = Dataset(reports_df, partition_by=("store_id",))
    return publish(reports_df.sparkSession, out_dir, {STORE_REPORTS: dataset})


def weekly_history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the weekly scorecard history table, partitioned by `week_start`."""
    return StoredTable(spark, path, _WEEKLY_SCHEMA, partition_by="week_start")


def write_weekly_scorecards(
    cards: Scorecards, path: str, week_starts: Iterable[date] | None = None
) -> StoredTable:
    """Overwrite the whole history table, or only the partitions for `week_starts` (Mondays)."""
    history_table = weekly_history_table(cards.rows.sparkSession, path)
    if week_starts is None:
        history_table.replace(cards.report())
    else:
        week_starts = list(week_starts)
        history_table.replace(
            cards.report().filter(col("week_start").isin(week_starts)),
            partitions=week_starts,
        )
    return history_table


def _read_with_label(
    publication: Publication, dataset_name: str, label_col: str
) -> DataFrame:
    return publication.read(dataset_name).select(
        lit(dataset_name).alias(label_col), "*"
    )


def _range_partition_by_store(df: DataFrame, secondary_key: str) -> DataFrame:
    """Range-partition to write few files per store while splitting large stores across tasks."""
    return df.repartitionByRange(get_shuffle_partitions(df), "store_id", secondary_key)
