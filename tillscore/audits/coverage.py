"""Completeness checks on the exports: filtered rows, missing dates and duplicate fee lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from tillscore.functions.clock import to_calendar_date, in_hours
from tillscore.operators.filters import filter_not_null, with_drop_reason
from tillscore.operators.former_staff import mark_former_staff
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.sequences import group_by_consecutive_dates
from tillscore.operators.tuning import get_shuffle_partitions, repartition_for_fanout
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise


def count_checkout_outcomes(
    checkouts_df: DataFrame,
    former_staff_df: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count each store's checkouts by drop reason or, if retained, by peak or off-peak period."""
    hour = col("hour_of_day")
    period = (
        when(in_hours(hour, settings.peak_hours), "peak")
        .when(hour.isNotNull(), "off_peak")
        .otherwise("no_time")
    )
    staff_counts_df = (
        with_drop_reason(checkouts_df, settings)
        .groupBy("store_id", "staff", "dropped_by", period.alias("period"))
        .count()
    )
    outcome = coalesce("dropped_by", when(col("is_former"), "former_staff"), "period")
    return (
        mark_former_staff(staff_counts_df, former_staff_df)
        .groupBy("store_id", outcome.alias("outcome"))
        .agg(F.sum("count").alias("txns"))
        .withColumn(
            "share", col("txns") / F.sum("txns").over(Window.partitionBy("store_id"))
        )
    )


def find_checkout_date_gaps(
    checkouts_df: DataFrame, fee_lines_df: DataFrame
) -> DataFrame:
    """Find date ranges where a store has fees but no checkouts, which suggests missing exports."""
    fee_days_df = (
        filter_not_null(fee_lines_df, "fee_at")
        .groupBy("store_id", to_calendar_date(col("fee_at")).alias("day"))
        .count()
    )
    checkout_days_df = (
        filter_not_null(checkouts_df, "completed_at")
        .select("store_id", to_calendar_date(col("completed_at")).alias("day"))
        .distinct()
    )
    missing_days_df = fee_days_df.join(
        checkout_days_df, ["store_id", "day"], "left_anti"
    )
    return (
        group_by_consecutive_dates(missing_days_df, ["store_id"], "day", step_days=1)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("count").alias("fee_rows"),
        )
        .drop("run")
    )


def find_overlapping_fee_exports(fee_lines_df: DataFrame) -> DataFrame:
    """Find pairs of a store's fee exports that share lines and therefore inflate its fee totals.

    To avoid a line-level self-join, lines are first aggregated by the set of files containing
    them. Every pair of files within such a set appears in the result.
    """
    file_sets_df = materialise(
        fee_lines_df.filter(col("receipt_id").isNotNull())
        .groupBy("store_id", "receipt_id", "fee_name", "fee_at")
        .agg(sort_array(collect_set("source_file")).alias("files"))
        .groupBy("store_id", "files")
        .agg(count("*").alias("lines")),
        "export-sets",
    )
    files_df = file_sets_df.select("*", explode("files").alias("file_a"))
    # Salt the file sets so a large one is spread across tasks before the quadratic pair expansion.
    num_partitions = lit(get_shuffle_partitions(file_sets_df))
    last_index = size("files") - 1
    salted_df = file_sets_df.withColumn(
        "share", explode(sequence(lit(0), least(last_index, num_partitions - 1)))
    )
    subsequent_files = F.slice("files", col("place") + 2, size("files"))
    pairs_df = (
        repartition_for_fanout(salted_df, "files", "share")
        .withColumn("place", explode(sequence("share", last_index, num_partitions)))
        .withColumn("file_a", get("files", "place"))
        .select(
            "store_id", "file_a", "lines", explode(subsequent_files).alias("file_b")
        )
        .groupBy("store_id", "file_a", "file_b")
        .agg(F.sum("lines").alias("shared_lines"))
    )
    line_counts_df = files_df.groupBy("store_id", "file_a").agg(F.sum("lines"))
    for side in "ab":
        side_counts_df = line_counts_df.toDF(
            "store_id", f"file_{side}", f"lines_{side}"
        )
        pairs_df = skew_safe_join(
            pairs_df, side_counts_df, ["store_id", f"file_{side}"]
        )
    same_content = col("shared_lines") == greatest("lines_a", "lines_b")
    return pairs_df.select(
        "store_id",
        "file_a",
        "file_b",
        "shared_lines",
        "lines_a",
        "lines_b",
        same_content.alias("same_content"),
    )
