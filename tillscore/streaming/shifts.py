"""Incremental sessionization of streaming checkouts into shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, lit

from tillscore.functions.clock import interval, to_week_start
from tillscore.operators.sequences import (
    SHIFT_GAP_SECONDS,
    merge_partial_shifts,
    build_partial_shifts,
)
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.stored_table import StoredTable
from tillscore.storage.workspace import materialise
from tillscore.streaming.arrivals import process_available_batches

_SCHEMA = (
    "store_id bigint, staff string, shift_start timestamp_ntz, shift_end timestamp_ntz, "
    "txns bigint, within_target bigint, week_start date, reach_from date, reach_to date"
)


def update_shifts(
    checkouts: DataFrame, job_dir: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Update the shifts table incrementally. A late checkout can extend a shift or merge two.

    Spark's session windows need a watermark to evict session state, so the stored table holds the
    state instead. Each micro-batch rewrites only the week partitions whose shifts it can change.
    """
    shifts_table = StoredTable(
        checkouts.sparkSession, f"{job_dir}/shifts", _SCHEMA, "week_start"
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        partial_shifts, batch_weeks = _write_to_scratch(
            _with_week_columns(build_partial_shifts(batch_df, settings))
        )
        # The batch's own partitions are always rewritten, so only search the other partitions.
        other_shifts = shifts_table.read(
            shifts_table.partitions().difference(batch_weeks)
        )
        adjacent_shifts = other_shifts.filter(_overlaps_any_week(batch_weeks))
        affected_weeks = {*batch_weeks, *shifts_table.partitions_of(adjacent_shifts)}
        merged_shifts = merge_partial_shifts(
            shifts_table.read(affected_weeks).unionByName(partial_shifts)
        )
        shifts_table.replace(
            _with_week_columns(merged_shifts), batch_id, affected_weeks
        )

    process_available_batches(checkouts, job_dir, merge_batch)
    return shifts_table.read().drop("week_start", "reach_from", "reach_to")


def _write_to_scratch(partial_shifts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Materialise partial shifts and return them with the weeks observed during the write."""
    observation = Observation()
    weeks = collect_set("week_start").cast("array<string>").alias("weeks")
    materialised_df = materialise(
        partial_shifts.observe(observation, weeks), "shift-pieces"
    )
    return materialised_df, observation.get["weeks"]


def _with_week_columns(shifts: DataFrame) -> DataFrame:
    """Add each shift's partition week and the first and last week whose checkouts could extend it.

    Parquet statistics on `reach_from` and `reach_to` let a batch skip files for unrelated weeks.
    """
    start = col("shift_start")
    end = col("shift_end")
    gap = interval(SHIFT_GAP_SECONDS)
    timestamps = {"week_start": start, "reach_from": start - gap, "reach_to": end + gap}
    return shifts.withColumns(
        {name: to_week_start(ts) for name, ts in timestamps.items()}
    )


def _overlaps_any_week(weeks: list[str]) -> Column:
    """Build a predicate that is true if any of `weeks` is between `reach_from` and `reach_to`.

    Splitting the list in half keeps the expression tree shallow when a batch spans many weeks.
    """
    if len(weeks) > 1:
        mid = len(weeks) // 2
        return _overlaps_any_week(weeks[:mid]) | _overlaps_any_week(weeks[mid:])
    week = lit(weeks[0] if weeks else None).cast("date")
    return week.between(col("reach_from"), col("reach_to"))
