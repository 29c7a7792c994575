"""Bootstrap confidence estimates for speed tiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    log2,
    signum,
    sort_array,
    struct,
    var_pop,
    xxhash64,
)

from tillscore.functions.tiers import RATED_TIERS
from tillscore.operators.filters import apply_channel_rules
from tillscore.operators.former_staff import drop_former_staff
from tillscore.operators.scoring import filter_eligible
from tillscore.operators.speed import (
    TOTALS_SCHEMA,
    with_row_totals,
    totals_agg_exprs,
    with_speed_metrics,
)
from tillscore.operators.tuning import repartition_for_fanout
from tillscore.settings import DEFAULTS, ReportSettings

# With this many samples, an estimated probability has a standard error of at most 0.025.
BOOTSTRAP_SAMPLES = 400


def tier_probabilities(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Estimate each staff member's tier probabilities by resampling checkouts with replacement.

    Checkouts are first aggregated into log2 duration buckets. Each bootstrap sample draws a count
    per bucket, so its cost is independent of the number of checkouts. The share within target and
    rare outliers (tills left open) are resampled exactly; only the variation within a bucket uses
    a normal approximation.
    """
    seconds = col("seconds")
    bucket = signum(seconds) * ceil(log2(1 + F.abs(seconds)))
    buckets_df = (
        with_row_totals(apply_channel_rules(checkouts, settings), settings)
        .groupBy("staff", bucket.alias("band"), col("within_target").alias("on_target"))
        .agg(
            *totals_agg_exprs(), coalesce(var_pop(seconds), lit(0.0)).alias("variance")
        )
    )
    bucket_stats = struct(
        "band",
        "on_target",
        "txns",
        col("band").isNotNull().cast("long").alias("timed"),
        (col("total_seconds") / col("txns")).alias("mean"),
        "variance",
    )
    staff_df = buckets_df.groupBy("staff").agg(
        sort_array(collect_list(bucket_stats)).alias("bands"), *totals_agg_exprs()
    )
    current_staff_df = drop_former_staff(
        filter_eligible(staff_df, settings), former_staff
    )
    rated_df = with_speed_metrics(
        repartition_for_fanout(current_staff_df, "staff"), settings
    )
    samples_df = rated_df.select(
        "staff",
        col("speed_tier").alias("own_tier"),
        "bands",
        xxhash64("staff").alias("seed"),
    ).mapInArrow(_bootstrap_totals, f"staff string, own_tier string, {TOTALS_SCHEMA}")
    probability_exprs = [
        (count_if(col("speed_tier") == tier) / BOOTSTRAP_SAMPLES).alias(
            f"p_{tier.lower()}"
        )
        for tier in RATED_TIERS
    ]
    return (
        with_speed_metrics(samples_df, settings)
        .groupBy("staff", "txns", "own_tier")
        .agg(*probability_exprs)
        .withColumnRenamed("own_tier", "speed_tier")
    )


def _bootstrap_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a batch of resampled totals for each staff member.

    Seeding by staff name keeps the samples deterministic across partitions and task retries.
    """
    for batch in batches:
        for index, (seed, buckets) in enumerate(
            zip(batch["seed"].to_pylist(), batch["bands"])
        ):
            txns, timed, on_target, mean, variance = (
                buckets.values.field(name).to_numpy()
                for name in ("txns", "timed", "on_target", "mean", "variance")
            )
            rng = np.random.default_rng(abs(seed))
            bucket_counts = rng.multinomial(
                txns.sum(), txns / txns.sum(), size=BOOTSTRAP_SAMPLES
            )
            noise = np.sqrt(bucket_counts @ variance) * rng.standard_normal(
                BOOTSTRAP_SAMPLES
            )
            yield pa.record_batch(
                {
                    "staff": pa.repeat(batch["staff"][index], BOOTSTRAP_SAMPLES),
                    "own_tier": pa.repeat(batch["own_tier"][index], BOOTSTRAP_SAMPLES),
                    "txns": bucket_counts.sum(axis=1),
                    "timed_txns": bucket_counts @ timed,
                    "within_target": bucket_counts @ on_target,
                    "total_seconds": bucket_counts @ mean + noise,
                }
            )
