"""Change detection between consecutive uploads of a transaction export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    when,
)

from tillscore.functions.channels import ORDER_COLUMNS
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.ordering import running_total
from tillscore.sources.checkout_csv import parse_checkout_uploads
from tillscore.sources.uploads import repartition_if_needed
from tillscore.storage.workspace import materialise

_CHECKOUT_COLUMNS = ("staff", "minutes", "completed_at", *ORDER_COLUMNS)


def compare_reuploads(uploads: DataFrame) -> DataFrame:
    """Count the checkouts each upload kept, added and removed relative to the previous upload.

    Only paths uploaded more than once are parsed, and each upload is parsed once. The diff compares
    counts per distinct row instead of joining rows, so duplicates cause no join fan-out.
    """
    upload_pairs = materialise(_pair_consecutive_uploads(uploads), "reuploads")
    pair_members = upload_pairs.select(
        col("file_id").alias("newer_id"),
        explode(array("file_id", "previous_file_id")).alias("file_id"),
    )
    uploads_to_parse = skew_safe_join(
        repartition_if_needed(uploads), pair_members, ["file_id"], "left_semi"
    )
    rows = skew_safe_join(
        parse_checkout_uploads(uploads_to_parse), pair_members, ["file_id"], "inner"
    )

    is_data_row = col("row_no") > 0
    is_newer = col("file_id") == col("newer_id")
    row_counts = rows.groupBy(col("newer_id").alias("file_id"), *_CHECKOUT_COLUMNS).agg(
        count_if(is_data_row & ~is_newer).alias("before"),
        count_if(is_data_row & is_newer).alias("now"),
        bool_or(is_newer & col("reason").isNotNull()).alias("rejected"),
    )
    old_count = col("before")
    new_count = col("now")
    unchanged_count = least("before", "now")
    changes = row_counts.groupBy("file_id").agg(
        bool_or("rejected").alias("rejected"),
        F.sum(unchanged_count).alias("kept_rows"),
        F.sum(new_count - unchanged_count).alias("added_rows"),
        F.sum(old_count - unchanged_count).alias("removed_rows"),
        count_distinct(when(old_count != new_count, col("staff"))).alias(
            "staff_affected"
        ),
    )
    return upload_pairs.join(changes, "file_id")


def _pair_consecutive_uploads(uploads: DataFrame) -> DataFrame:
    metadata = uploads.select("file_id", "file_path", "arrived_at")
    numbered = running_total(metadata, ["file_path"], ["arrived_at", "file_id"], lit(1))
    previous = numbered.select(
        "file_path",
        (col("preceding") + 1).alias("preceding"),
        col("file_id").alias("previous_file_id"),
    )
    paired = numbered.join(previous, ["file_path", "preceding"])
    return paired.select("file_id", "file_path", "previous_file_id")
