"""Filters that select the checkouts and fee lines included in reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, hour, when

from tillscore.functions.channels import is_delivery, is_in_store, is_non_stop
from tillscore.functions.clock import in_hours
from tillscore.operators.former_staff import former_staff_spellings
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.tuning import with_columns_no_pushdown
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

# Durations outside this range indicate a clock fault or a till that was left open.
MIN_VALID_SECONDS = 1
MAX_VALID_SECONDS = 1800

_PROBE_ROWS = 1000


def drop_deliveries(
    checkouts: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Drop deliveries, whose duration does not reflect the queue at the till."""
    return checkouts.filter(~is_delivery(settings))


def drop_non_stop_orders(
    checkouts: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Drop orders from the non-stop channel."""
    return checkouts.filter(~is_non_stop(settings))


def filter_counter_checkouts(
    checkouts: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Apply the two row-level channel rules and add `is_in_store` for the in-store rule."""
    filtered_df = drop_non_stop_orders(drop_deliveries(checkouts, settings), settings)
    return filtered_df.withColumn("is_in_store", is_in_store(settings))


def keep_in_store_if_any(df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Keep only `is_in_store` rows, or all rows if there are none.

    The fallback is needed because some tills never record that order type. `df` may hold checkouts
    or totals. The check applies per group if `group_keys` is given, otherwise to the whole table.
    """
    if not group_keys:
        return df.filter("is_in_store") if _has_in_store(df) else df
    group_flags_df = df.groupBy(*group_keys).agg(
        bool_or("is_in_store").alias("is_in_store")
    )
    return skew_safe_join(df, group_flags_df, [*group_keys, "is_in_store"], "left_semi")


def aggregate_in_store_if_any(
    df: DataFrame,
    keys: Sequence[str | Column],
    agg_func: Callable[[DataFrame, Sequence[str | Column]], DataFrame],
) -> DataFrame:
    """Compute `agg_func(keep_in_store_if_any(df), keys)` in one scan, even with no in-store rows.

    If the first few rows include an in-store sale, the filter is applied before aggregating.
    Otherwise `is_in_store` is added to the grouping keys and the rule is applied to the result.
    """
    if any(row.is_in_store for row in df.select("is_in_store").take(_PROBE_ROWS)):
        return agg_func(df.filter("is_in_store"), keys)
    totals_df = materialise(agg_func(df, [*keys, "is_in_store"]), "totals")
    return keep_in_store_if_any(totals_df).drop("is_in_store")


def apply_channel_rules(
    checkouts: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Drop deliveries and non-stop orders, then keep only in-store sales if there are any.

    These rules run before former staff are dropped, so their sales can trigger the in-store rule.
    """
    return keep_in_store_if_any(filter_counter_checkouts(checkouts, settings))


def filter_reportable_checkouts(
    checkouts: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return the individual checkouts that pass the channel rules, excluding former staff."""
    former_names_df = former_staff_spellings(checkouts, former_staff)
    return skew_safe_join(
        apply_channel_rules(checkouts, settings),
        former_names_df,
        ["staff"],
        "left_anti",
    )


def with_drop_reason(
    checkouts: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Add `dropped_by`: the first channel rule that drops the row, or null if none does."""
    reason = when(is_delivery(settings), "delivery").when(
        is_non_stop(settings), "non_stop"
    )
    if _has_in_store(filter_counter_checkouts(checkouts, settings)):
        reason = reason.when(~is_in_store(settings), "not_in_store")
    return checkouts.withColumn("dropped_by", reason)


def _has_in_store(df: DataFrame) -> bool:
    """Return whether any row is in-store.

    The scan stops at the first match, so this normally reads only a few rows of one file.
    """
    return not df.filter("is_in_store").isEmpty()


def filter_programme_lines(fee_lines: DataFrame) -> DataFrame:
    """Keep the fee lines that are loyalty sign-ups."""
    return fee_lines.filter("is_programme")


def filter_signup_lines(fee_lines: DataFrame) -> DataFrame:
    """Keep the programme lines that have a receipt ID, since only those can be counted."""
    return filter_programme_lines(fee_lines).filter(col("receipt_id").isNotNull())


def filter_by_hours(df: DataFrame, time_column: str, hours: Iterable[int]) -> DataFrame:
    """Keep rows whose `time_column` falls in one of the given hours of the day."""
    return _filter_without_pushdown(df, time_column, in_hours(hour(time_column), hours))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where a parsed timestamp or numeric column is not null."""
    return _filter_without_pushdown(df, column, col(column).isNotNull())


def filter_valid_duration(checkouts: DataFrame) -> DataFrame:
    """Keep checkouts whose duration is within the valid range."""
    is_valid = col("seconds").between(MIN_VALID_SECONDS, MAX_VALID_SECONDS)
    return _filter_without_pushdown(checkouts, "seconds", is_valid)


def filter_valid_timing(checkouts: DataFrame) -> DataFrame:
    """Keep checkouts with a non-null completion time and a valid duration."""
    return filter_not_null(filter_valid_duration(checkouts), "completed_at")


def _filter_without_pushdown(
    df: DataFrame, column: str, condition: Column
) -> DataFrame:
    return with_columns_no_pushdown(df, {column: col(column)}).filter(condition)
