"""Checkout duration audits: concurrent checkouts under one login, and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lead,
    lit,
    sequence,
    stack,
    when,
)

from tillscore.functions.clock import HOUR, to_wall_seconds
from tillscore.operators.filters import MAX_VALID_SECONDS, filter_valid_timing
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.quantiles import exact_quantiles
from tillscore.operators.sequences import WORKER_KEYS
from tillscore.operators.speed import duration_histogram
from tillscore.operators.tuning import get_shuffle_partitions
from tillscore.settings import DEFAULTS, ReportSettings

SWEEP_BUCKET_SECONDS = 3 * HOUR

# A sweep task buffers its rows three times: in the partial and final aggregates of `distinct` and
# in the sort. Tripling the partition count keeps its memory use within that of a shuffle task.
_SWEEP_TASKS_PER_SHUFFLE_TASK = 3

# Durations more than this many interquartile ranges above the upper quartile are outliers.
FENCE_IQR_MULTIPLIER = 3
FENCE_MARGIN_SECONDS = 1e-6


def count_concurrent_checkouts(checkouts: DataFrame) -> DataFrame:
    """Return the overlapping checkout count and peak concurrency per store and staff name.

    Runs a sweep line over start and end events, partitioned by time bucket to avoid skew from busy
    shared logins. A checkout is counted in the bucket where it starts, and is replicated to an
    adjacent bucket if it could overlap a checkout that starts there. Duplicates fall into the same
    buckets, so deduplication and the sweep share one shuffle.
    """
    duration = floor(col("seconds") + 0.5)
    start = to_wall_seconds(col("completed_at")) - duration
    spans = filter_valid_timing(checkouts).select(
        *WORKER_KEYS, start.alias("start"), duration.alias("length")
    )

    start = col("start")
    end = col("start") + col("length")
    buckets = sequence(_sweep_bucket(start - MAX_VALID_SECONDS), _sweep_bucket(end - 1))
    events = (
        spans.withColumn("slot", explode(buckets))
        .repartition(
            _SWEEP_TASKS_PER_SHUFFLE_TASK * get_shuffle_partitions(spans),
            *WORKER_KEYS,
            "slot",
        )
        .distinct()
        .select(*WORKER_KEYS, "slot", stack(lit(2), start, lit(1), end, lit(-1)))
        .toDF(*WORKER_KEYS, "slot", "at", "change")
    )
    # End events sort before start events, so back-to-back checkouts do not count as overlapping.
    event_window = Window.partitionBy(*WORKER_KEYS, "slot").orderBy("at", "change")
    running_counts = events.withColumns(
        {
            "open": F.sum("change").over(
                event_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_change": lead("change").over(event_window),
        }
    )
    has_overlap = (col("open") > 1) | (col("next_change") == 1)
    return (
        running_counts.filter(
            (col("change") == 1) & (_sweep_bucket(col("at")) == col("slot"))
        )
        .groupBy(*WORKER_KEYS)
        .agg(
            count("*").alias("spans"),
            count_if(has_overlap).alias("overlapping_spans"),
            F.max("open").alias("max_open"),
        )
    )


def _sweep_bucket(wall_seconds: Column) -> Column:
    return floor(wall_seconds / SWEEP_BUCKET_SECONDS)


def summarize_duration_outliers(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return outlier counts and the mean duration with and without outliers, per staff member.

    Outliers are durations that are zero, negative or above the upper IQR fence.
    """
    seconds, txns = col("seconds"), col("txns")
    histogram = duration_histogram(checkouts, former_staff, settings).filter(
        seconds.isNotNull()
    )
    quartiles = exact_quantiles(
        histogram, ["staff"], "seconds", "txns", {"q1": 0.25, "q3": 0.75}
    )
    upper_fence = col("q3") + FENCE_IQR_MULTIPLIER * (col("q3") - col("q1"))
    fences = quartiles.select("staff", upper_fence.alias("upper_fence"))

    too_short = seconds <= 0
    too_long = ~too_short & (seconds - col("upper_fence") > FENCE_MARGIN_SECONDS)
    inlier_txns = when(~too_short & ~too_long, txns)
    return (
        skew_safe_join(histogram, fences, ["staff"])
        .groupBy("staff")
        .agg(
            F.sum(txns).alias("timed_txns"),
            F.max("upper_fence").alias("upper_fence"),
            F.sum(txns * too_short.cast("int")).alias("too_short"),
            F.sum(txns * too_long.cast("int")).alias("too_long"),
            (F.sum(seconds * txns) / F.sum(txns)).alias("avg_seconds"),
            (F.sum(seconds * inlier_txns) / F.sum(inlier_txns)).alias(
                "avg_without_outliers"
            ),
        )
        .filter(col("timed_txns") >= settings.min_txns)
    )
