"""Approximate aggregations using bounded-size sketches that can be merged to any coarser grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from tillscore.functions.clock import to_calendar_date, to_week_start
from tillscore.insights.pace import PERCENTILES
from tillscore.operators.filters import filter_signup_lines, filter_not_null

# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2048

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8% and uses at most 16 KB.
HLL_LG_CONFIG_K = 14


def compute_approx_percentiles(checkouts: DataFrame) -> DataFrame:
    """Compute approximate duration percentiles per store and week, per store, and chain-wide.

    Each checkout is added to one KLL sketch, and the rollup merges those sketches. Rolled-up
    grouping columns are null in subtotal rows.
    """
    valid_checkouts = filter_not_null(
        filter_not_null(checkouts, "seconds"), "completed_at"
    )
    sketch = col("sketch")
    return (
        valid_checkouts.groupBy(
            "store_id", to_week_start(col("completed_at")).alias("week_start")
        )
        .agg(kll_sketch_agg_double("seconds", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .rollup("store_id", "week_start")
        .agg(kll_merge_agg_double(sketch, QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            "store_id",
            "week_start",
            kll_sketch_get_n_double(sketch).alias("timed_txns"),
            *(
                kll_sketch_get_quantile_double(sketch, lit(quantile)).alias(name)
                for name, quantile in PERCENTILES.items()
            ),
        )
    )


def build_daily_signup_summaries(fee_lines: DataFrame) -> DataFrame:
    """Return the sign-up line count and an HLL sketch of receipt IDs per staff member and date."""
    return (
        filter_not_null(filter_signup_lines(fee_lines), "fee_at")
        .groupBy("staff", to_calendar_date(col("fee_at")).alias("fee_date"))
        .agg(
            count("*").alias("fee_rows"),
            hll_sketch_agg("receipt_id", HLL_LG_CONFIG_K).alias("receipts"),
        )
    )


def estimate_signups(summaries: DataFrame) -> DataFrame:
    """Estimate distinct sign-ups per staff member, per week and overall from the daily summaries."""
    grain = (
        when(grouping("staff") == 0, "staff")
        .when(grouping("week_start") == 0, "week")
        .otherwise("all")
    )
    return (
        summaries.withColumn("week_start", to_week_start(col("fee_date")))
        .groupingSets([["staff"], ["week_start"], []], "staff", "week_start")
        .agg(
            grain.alias("grain"),
            F.sum("fee_rows").alias("fee_rows"),
            hll_sketch_estimate(hll_union_agg("receipts")).alias("signups"),
        )
        .select("grain", "staff", "week_start", "fee_rows", "signups")
    )
