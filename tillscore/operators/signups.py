"""Loyalty sign-ups, counted as distinct receipts because fee exports overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit

from tillscore.operators.filters import filter_programme_lines
from tillscore.operators.former_staff import drop_former_staff


def count_signups(
    fee_lines_df: DataFrame, keys: Sequence[str | Column] = ("staff",)
) -> DataFrame:
    """Count `acquisitions` for each key with a programme line; 0 if all its receipt IDs are null."""
    return (
        filter_programme_lines(fee_lines_df)
        .groupBy(*keys)
        .agg(count_distinct("receipt_id").alias("acquisitions"))
    )


def signup_report(fee_lines_df: DataFrame, former_staff: DataFrame | None) -> DataFrame:
    """Return the sign-up count, fee total and first and last sign-up time per current staff member.

    The fee total is not deduplicated, so loading an export twice double-counts its fees.
    """
    per_staff_df = (
        filter_programme_lines(fee_lines_df)
        .groupBy("staff")
        .agg(
            count_distinct("receipt_id").alias("acquisitions"),
            coalesce(F.sum("cash_value"), lit(0.0)).alias("fee_total"),
            F.min("fee_at").alias("first_at"),
            F.max("fee_at").alias("last_at"),
        )
    )
    return drop_former_staff(per_staff_df, former_staff)
