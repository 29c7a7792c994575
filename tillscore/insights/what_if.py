"""What-if analysis of the scorecard under alternative settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from tillscore.functions.tiers import ACQUISITION_TIERS, SPEED_TIERS
from tillscore.operators.filters import apply_channel_rules
from tillscore.operators.former_staff import drop_former_staff
from tillscore.operators.grids import expand_grid
from tillscore.operators.scoring import (
    join_signups,
    compute_quartiles,
    with_coaching,
    with_rates,
)
from tillscore.operators.signups import count_signups
from tillscore.operators.speed import (
    with_row_totals,
    totals_agg_exprs,
    with_speed_metrics,
)
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

TARGET_SECONDS_GRID = (60, 75, 90, 105, 120)
MIN_TXNS_GRID = (10, 30, 100)


def sweep_settings(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None,
    target_seconds_grid: Sequence[int] = TARGET_SECONDS_GRID,
    min_txns_grid: Sequence[int] = MIN_TXNS_GRID,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute thresholds and staff counts per tier for each grid combination, in a single pass."""
    counts_by_target = map_from_arrays(
        lit(list(target_seconds_grid)),
        array(*(count_if(col("seconds") <= t) for t in target_seconds_grid)),
    )
    staff_speed = (
        with_row_totals(apply_channel_rules(checkouts, settings), settings)
        .groupBy("staff")
        .agg(*totals_agg_exprs(), counts_by_target.alias("within"))
    )
    staff_counts = drop_former_staff(
        join_signups(staff_speed, count_signups(fee_lines)), former_staff
    )
    staff_rates = expand_grid(
        with_rates(materialise(staff_counts, "staff-counts")), min_txns=min_txns_grid
    )

    is_eligible = col("txns") >= col("min_txns")
    # Safe to broadcast: one row per min_txns value, regardless of input size.
    thresholds = broadcast(
        compute_quartiles(staff_rates.filter(is_eligible), ["min_txns"])
    )
    scenarios = (
        staff_rates.join(thresholds, "min_txns", "left")
        .fillna({"p25": 0.0, "p75": 0.0})
        .drop("within_target")
        .select("*", explode("within").alias("target_seconds", "within_target"))
    )
    tiered = with_speed_metrics(scenarios, replace(settings, min_txns=0)).withColumn(
        "speed_tier", when(is_eligible, col("speed_tier")).otherwise("Gray")
    )

    grid_keys = ["target_seconds", "min_txns"]
    tier_count_exprs = [
        count_if(col(tier_col) == tier).alias(f"{tier.lower()}_staff")
        for tier_col, tiers in (
            ("speed_tier", SPEED_TIERS),
            ("acq_tier", ACQUISITION_TIERS),
        )
        for tier in tiers
    ]
    tier_counts = (
        with_coaching(tiered).groupBy(*grid_keys, "p25", "p75").agg(*tier_count_exprs)
    )
    grid = expand_grid(
        checkouts.sparkSession.range(1),
        target_seconds=target_seconds_grid,
        min_txns=min_txns_grid,
    )
    return grid.select(*grid_keys).join(tier_counts, grid_keys, "left").fillna(0)
