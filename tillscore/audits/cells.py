"""Data quality checks for missing and unparseable values in the raw exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from tillscore.functions.cells import is_missing, to_number, to_wall_clock

# Columns to validate in each table, mapped to their parser (None for plain text columns).
CHECKED_COLUMNS: dict[str, dict[str, Callable[[Column], Column] | None]] = {
    "checkouts": {
        "transaction_by": None,
        "transaction_time": to_number,
        "transaction_completed": to_wall_clock,
        "order_type": None,
    },
    "fee_lines": {
        "receipt_id": None,
        "fee_donation_name": None,
        "transaction_date": to_wall_clock,
        "cash_value": to_number,
        "staff": None,
    },
}


def get_invalid_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Return the source row once per unparseable cell, adding `column_name` and `raw_text`."""
    parse_errors = [
        when(
            ~is_missing(col(column)) & parser(col(column)).isNull(),
            struct(lit(column).alias("column_name"), col(column).alias("raw_text")),
        )
        for column, parser in CHECKED_COLUMNS[table].items()
        if parser
    ]
    return raw_df.select(inline(array(*parse_errors)), "*").filter(
        col("column_name").isNotNull()
    )


def count_invalid_cells(
    raw_df: DataFrame, invalid_rows_df: DataFrame, table: str
) -> DataFrame:
    """Count missing and unparseable cells per store and checked column."""
    column_counts = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(is_missing(col(column))).alias("missing_cells"),
        )
        for column in CHECKED_COLUMNS[table]
    ]
    join_keys = ["store_id", "column_name"]
    error_counts_df = invalid_rows_df.groupBy(*join_keys).agg(
        count("*").alias("unreadable_cells")
    )
    return (
        raw_df.groupBy("store_id")
        .agg(array(*column_counts).alias("counts"))
        .select("store_id", inline("counts"))
        .join(error_counts_df, join_keys, "left")
        .fillna({"unreadable_cells": 0})
        .select(lit(table).alias("source_table"), "*")
    )
