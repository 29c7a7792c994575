"""Daily speed aggregates for reporting on any period or former staff list without raw checkouts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillscore.functions.clock import to_calendar_date, in_hours, to_week_start
from tillscore.operators.filters import filter_counter_checkouts
from tillscore.operators.speed import (
    TOTALS_SCHEMA,
    with_row_totals,
    speed_report_from_totals,
    sum_totals,
    totals_agg_exprs,
)
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.stored_table import StoredTable

_KEYS = ("work_date", "staff", "is_in_store", "is_peak")
_SCHEMA = (
    "work_date date, staff string, is_in_store boolean, is_peak boolean, "
    f"{TOTALS_SCHEMA}, week_start date"
)


class DailyTotals:
    """Speed totals per date, staff member, in-store flag and peak flag.

    Checkouts without a timestamp have a null date. The former staff filter and the in-store rule
    are applied at query time, since later data can change both.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: ReportSettings = DEFAULTS
    ):
        self._table = StoredTable(spark, path, _SCHEMA, partition_by="week_start")
        self._settings = settings

    def summarise(self, checkouts: DataFrame) -> DataFrame:
        """Aggregate typed checkouts by key and arrival date, keeping the latest `arrived_at`."""
        keyed_df = filter_counter_checkouts(checkouts, self._settings).withColumns(
            {
                "work_date": to_calendar_date(col("completed_at")),
                "is_peak": in_hours(col("hour_of_day"), self._settings.peak_hours),
                "arrival_date": to_calendar_date(col("arrived_at")),
            }
        )
        grouped = with_row_totals(keyed_df, self._settings).groupBy(
            *_KEYS, "arrival_date"
        )
        return grouped.agg(*totals_agg_exprs(), F.max("arrived_at").alias("arrived_at"))

    def add(self, checkouts: DataFrame, batch_label: str) -> None:
        """Merge typed checkouts by work date, rewriting only the affected week partitions."""
        self.add_summary(self.summarise(checkouts), batch_label)

    def add_summary(self, summary: DataFrame, batch_label: str) -> None:
        """Like `add`, but for checkouts already aggregated by `summarise`."""
        if batch_label in self.batches():
            return
        totals = sum_totals(summary, _KEYS)
        self._table.merge(
            totals.withColumn("week_start", to_week_start(col("work_date"))),
            lambda stored_df, new_df: sum_totals(
                stored_df.unionByName(new_df), [*_KEYS, "week_start"]
            ),
            batch_label,
        )

    def batches(self) -> list[str]:
        """Return the labels of the applied batches."""
        return self._table.batches()

    def start_over(self) -> None:
        """Reset the table, clearing all rows and the batch history."""
        self._table.start_over()

    def read(self) -> DataFrame:
        """Return the totals. Seconds are rounded only on read, so errors do not accumulate."""
        return _round_totals(self._table.read())

    def speed_report(
        self,
        start_date: date | None,
        end_date: date | None,
        former_staff: DataFrame | None,
    ) -> DataFrame:
        """Build the speed report for an inclusive date range, pruning week partitions outside it.

        The result matches a report built from raw checkouts. Either bound may be None. Checkouts
        without a timestamp are included only if both are None.
        """
        period_df = self._table.read()
        work_date = col("work_date")
        week_start = col("week_start")
        if start_date:
            period_df = period_df.filter(
                (week_start >= to_week_start(lit(start_date)))
                & (work_date >= start_date)
            )
        if end_date:
            period_df = period_df.filter(
                (week_start <= end_date) & (work_date <= end_date)
            )
        return speed_report_from_totals(
            _round_totals(period_df), former_staff, self._settings
        )


def _round_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumn("total_seconds", F.round("total_seconds", 4)).drop(
        "week_start"
    )
