"""Distributed row numbers and running totals that avoid single-partition windows.

Rows are range-partitioned and sorted, which splits a large group into blocks across tasks. Each
block then only needs an offset: the total of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillscore.storage.workspace import checkpoint

SortOrder = Sequence[str | Column]

_ROWS_PER_SMALL_BLOCK = 2**16


def with_row_number(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Sort the rows and add a consecutive, 1-based row number column."""
    sorted_df = _materialise_sorted_blocks(rows, order)
    block_stats = sorted_df.groupBy("_block").agg(F.min("_place"), count("*")).collect()
    offsets, rows_seen = {}, 0
    for block_id, min_row_id, row_count in sorted(block_stats):
        offsets[block_id] = rows_seen + 1 - min_row_id
        rows_seen += row_count
    offset_array = np.array(
        [offsets.get(block_id, 0) for block_id in range(max(offsets, default=0) + 1)]
    )
    row_number = col("_place") + lit(offset_array)[col("_block")]
    return sorted_df.select(*rows.columns, row_number.alias(output_col))


def running_total(
    rows: DataFrame, within: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Add the exclusive running sum (`preceding`) and total (`group_total`) of `weight` per group."""
    # The blocks are shuffled again, and many small blocks balance better than one per task.
    small_block_id = floor(col("_place") / _ROWS_PER_SMALL_BLOCK)
    sorted_df = _materialise_sorted_blocks(rows, [*within, *order]).withColumn(
        "_block", small_block_id
    )
    block_keys = [*within, "_block"]
    block_totals_df = sorted_df.groupBy(*block_keys).agg(F.sum(weight).alias("_weight"))
    block_offsets_df = running_total_in_one_task(
        block_totals_df, within, ["_block"], col("_weight")
    )
    block_running_sum = _exclusive_running_sum(weight, block_keys, ["_place"])
    return sorted_df.join(block_offsets_df, block_keys).select(
        *rows.columns,
        (col("preceding") + block_running_sum).alias("preceding"),
        "group_total",
    )


def running_total_in_one_task(
    rows: DataFrame, within: Sequence[str], order: SortOrder, weight: Column
) -> DataFrame:
    """Compute `running_total` with a single shuffle, for groups known to be small."""
    return rows.withColumns(
        {
            "preceding": _exclusive_running_sum(weight, within, order),
            "group_total": F.sum(weight).over(Window.partitionBy(*within)),
        }
    )


def _exclusive_running_sum(
    weight: Column, within: Sequence[str], order: SortOrder
) -> Column:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(window) - weight


def _materialise_sorted_blocks(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort and checkpoint the rows, since recomputation would sample different range boundaries."""
    sorted_df = rows.orderBy(*order).withColumns(
        {"_block": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    return checkpoint(sorted_df)
