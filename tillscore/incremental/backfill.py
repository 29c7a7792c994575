"""Helpers for incrementally backfilling a stored table from a growing landed table."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillscore.functions.clock import to_calendar_date

_INITIAL_BATCH_LABEL = "0001-01-01 00:00:00/0"


class BackfillTarget(Protocol):
    """A stored table that is built from labelled batches."""

    def batches(self) -> list[str]:
        """Return the labels of the most recent batches, oldest first."""

    def start_over(self) -> None:
        """Reset the table, clearing all rows and the batch history."""


def get_unapplied_rows(df: DataFrame, target: BackfillTarget) -> DataFrame:
    """Return the landed rows that have not been applied to the target table yet.

    A batch label records the high-water mark (latest arrival time) and the cumulative row count.
    Normally only rows after the mark are returned. If the count up to the mark no longer matches,
    rows were landed with a backdated arrival time. There is no key to identify them by, so the
    target is reset and all rows are returned.
    """
    high_water_mark, applied_count = _get_high_water_mark(target)
    if (
        applied_count
        and df.filter(col("arrived_at") <= high_water_mark).count() != applied_count
    ):
        target.start_over()
        return df
    return df.filter(col("arrived_at") > high_water_mark) if applied_count else df


def iter_labelled_batches(
    df: DataFrame,
    target: BackfillTarget,
    max_batches: int,
    landed_row_count: Column | None = None,
) -> Iterator[tuple[DataFrame, str]]:
    """Split unapplied rows by arrival date and yield up to `max_batches` (batch, label) pairs.

    `df` should come from `get_unapplied_rows`. Batches are yielded oldest first. If `df` is
    pre-aggregated, `landed_row_count` gives the number of landed rows that each row represents.
    """
    arrived_at, (_, applied_count) = col("arrived_at"), _get_high_water_mark(target)
    row_count = count("*") if landed_row_count is None else F.sum(landed_row_count)
    daily_stats_df = df.groupBy(to_calendar_date(arrived_at)).agg(
        F.max(arrived_at).cast("string"), row_count
    )
    daily_stats = sorted(daily_stats_df.collect())
    for i in range(max_batches):
        if batch_stats := daily_stats[
            len(daily_stats)
            * i
            // max_batches : len(daily_stats)
            * (i + 1)
            // max_batches
        ]:
            (first_date, _, _), (_, last_arrival, _) = batch_stats[0], batch_stats[-1]
            applied_count += sum(daily_count for _, _, daily_count in batch_stats)
            in_batch = arrived_at.between(
                _timestamp_literal(str(first_date)), _timestamp_literal(last_arrival)
            )
            yield df.filter(in_batch), f"{last_arrival}/{applied_count}"


def _get_high_water_mark(target: BackfillTarget) -> tuple[Column, int]:
    last_arrival, applied_count = [_INITIAL_BATCH_LABEL, *target.batches()][-1].split(
        "/"
    )
    return _timestamp_literal(last_arrival), int(applied_count)


def _timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")
