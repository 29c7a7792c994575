"""SCD Type 2 history of each staff member's published speed tier across daily refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lead,
    lit,
    raise_error,
    row_number,
    struct,
    when,
)

from tillscore.functions.clock import to_calendar_date
from tillscore.operators.former_staff import drop_former_staff
from tillscore.operators.speed import (
    TOTALS_COLUMNS,
    TOTALS_SCHEMA,
    with_row_totals,
    sum_totals_over,
    totals_agg_exprs,
    with_speed_metrics,
)
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.stored_table import StoredTable

_PERIOD_COLUMNS = ("staff", "valid_from", "valid_to", "speed_tier", "txns_at_start")
_SCHEMA = (
    "staff string, valid_from date, valid_to date, speed_tier string, txns_at_start bigint, "
    f"as_of date, {TOTALS_SCHEMA}, is_open boolean"
)


class TierHistory:
    """Validity periods of each staff member's speed tier, based on all checkouts received so far.

    More rows can still arrive on a staff member's latest date and revert that date's tier change.
    The current period and any period that ended on that date therefore stay open: they hold the
    running totals and are rewritten by each batch. Closed periods are written once and are never
    read by later merges.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: ReportSettings = DEFAULTS
    ):
        self._table = StoredTable(spark, path, _SCHEMA, partition_by="is_open")
        self._settings = settings

    def summarise(self, checkouts: DataFrame) -> DataFrame:
        """Aggregate checkouts by staff member and arrival date, keeping the latest `arrived_at`."""
        as_of = to_calendar_date(col("arrived_at")).alias("as_of")
        grouped = with_row_totals(checkouts, self._settings).groupBy("staff", as_of)
        return grouped.agg(*totals_agg_exprs(), F.max("arrived_at").alias("arrived_at"))

    def add(self, checkouts: DataFrame, batch_label: str) -> None:
        """Merge checkouts that passed the channel rules and arrived after all previous batches.

        An arrival date before a staff member's latest stored date fails the batch and leaves the
        table unchanged.
        """
        self.add_summary(self.summarise(checkouts), batch_label)

    def add_summary(self, summary: DataFrame, batch_label: str) -> None:
        """Like `add`, but for checkouts already aggregated by `summarise`."""
        new_totals = summary.drop("arrived_at")
        open_periods = self._table.read([True])
        stored_totals = open_periods.filter(col("valid_to").isNull()).select(
            "staff", "as_of", *TOTALS_COLUMNS
        )
        confirmed_periods = open_periods.filter(
            col("valid_from") < col("as_of")
        ).select(*_PERIOD_COLUMNS)
        tiers = self._daily_tiers(stored_totals, new_totals).unionByName(
            confirmed_periods, allowMissingColumns=True
        )
        self._table.replace(_build_tier_periods(tiers), batch_label, partitions=[True])

    def batches(self) -> list[str]:
        """Return the labels of the applied batches."""
        return self._table.batches()

    def start_over(self) -> None:
        """Reset the table, clearing all rows and the batch history."""
        self._table.start_over()

    def read(self, former_staff: DataFrame | None = None) -> DataFrame:
        """Return current staff's tier periods. `valid_to` is the next period's start, or null."""
        return drop_former_staff(
            self._table.read().select(*_PERIOD_COLUMNS), former_staff
        )

    def _daily_tiers(
        self, stored_totals: DataFrame, new_totals: DataFrame
    ) -> DataFrame:
        """Compute end-of-day tiers for each staff member's latest stored date and each new date."""
        staff_window = Window.partitionBy("staff").orderBy("as_of")
        combined_totals = (
            stored_totals.withColumn("stored", lit(True))
            .unionByName(new_totals, allowMissingColumns=True)
            .groupBy("staff", "as_of")
            .agg(*totals_agg_exprs(), F.max("stored").alias("stored"))
        )
        valid_from = when(
            col("stored") & (row_number().over(staff_window) > 1),
            raise_error(
                "the batch holds an arrival date that the history already covers"
            ),
        ).otherwise(col("as_of"))
        return with_speed_metrics(
            sum_totals_over(combined_totals, staff_window), self._settings
        ).select(
            "staff",
            valid_from.alias("valid_from"),
            "speed_tier",
            col("txns").alias("txns_at_start"),
            struct("as_of", *TOTALS_COLUMNS).alias("latest"),
        )


def _build_tier_periods(tiers: DataFrame) -> DataFrame:
    staff_window = Window.partitionBy("staff").orderBy("valid_from")
    unbounded_window = staff_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_open = col("valid_to").isNull() | (col("valid_to") == col("latest.as_of"))
    return (
        tiers.withColumn("before", lag("speed_tier").over(staff_window))
        .withColumn("latest", last("latest").over(unbounded_window))
        .filter(~col("speed_tier").eqNullSafe(col("before")))
        .withColumn("valid_to", lead("valid_from").over(staff_window))
        .select(*_PERIOD_COLUMNS, "latest.*", is_open.alias("is_open"))
    )
