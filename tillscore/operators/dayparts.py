"""Aggregate totals for the whole day and per daypart (a named set of hours) in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    hour,
    inline,
    lit,
    struct,
    when,
)

from tillscore.functions.clock import in_hours
from tillscore.operators.speed import TOTALS_COLUMNS
from tillscore.settings import DEFAULTS, ReportSettings

OVERALL = "overall"
PEAK = "peak"

Dayparts = Mapping[str, Iterable[int]]


def speed_per_report(
    totals: DataFrame, keys: Sequence[str], dayparts: Dayparts
) -> DataFrame:
    """Sum totals per key and `report`: `OVERALL`, plus each daypart where the key has checkouts."""
    if OVERALL in dayparts:
        raise ValueError(f"{OVERALL!r} is the report for the whole day, not a daypart")
    report_conditions = {
        OVERALL: lit(True),
        **{
            name: in_hours(col("hour_of_day"), hours)
            for name, hours in dayparts.items()
        },
    }
    report_structs = [
        struct(
            lit(name).alias("report"),
            *(
                F.sum(when(condition, col(column))).alias(column)
                for column in TOTALS_COLUMNS
            ),
        )
        for name, condition in report_conditions.items()
    ]
    return (
        totals.groupBy(*keys)
        .agg(array(*report_structs).alias("reports"))
        .select(*keys, inline("reports"))
        .filter(col("txns") > 0)
    )


def count_signups_per_report(
    fee_lines: DataFrame,
    keys: Sequence[str],
    dayparts: Dayparts,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Count `acquisitions` per key and `report`, for keys with a programme line at any hour.

    `OVERALL` counts distinct programme receipts. `settings.peak_fees` controls which fee lines
    count toward a daypart.
    """
    is_programme = col("is_programme")
    if settings.peak_fees == "programme" or not dayparts:
        fee_lines = fee_lines.filter(is_programme)
    report_conditions = {
        OVERALL: is_programme,
        **{
            name: in_hours(col("hour_of_day"), hours)
            for name, hours in dayparts.items()
        },
    }
    flag_columns = {
        name: f"in_report_{index}" for index, name in enumerate(report_conditions)
    }
    receipts_df = (
        fee_lines.withColumn("hour_of_day", hour("fee_at"))
        .groupBy(*keys, "receipt_id")
        .agg(
            *(
                bool_or(report_conditions[name]).alias(flag)
                for name, flag in flag_columns.items()
            )
        )
    )
    report_structs = [
        struct(
            lit(name).alias("report"),
            count_if(col(flag) & col("receipt_id").isNotNull()).alias("acquisitions"),
        )
        for name, flag in flag_columns.items()
    ]
    return (
        receipts_df.groupBy(*keys)
        .agg(
            array(*report_structs).alias("reports"),
            bool_or(flag_columns[OVERALL]).alias("has_signed_up"),
        )
        .filter("has_signed_up")
        .select(*keys, inline("reports"))
    )
