"""Parsers from export text cells to typed values. Invalid values become null instead of raising."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nanvl,
    overlay,
    replace,
    substring_index,
    trim,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tillscore.functions.clock import HOUR, from_wall_seconds, interval

# Null markers used in the till exports, and the placeholder for rows without a staff name.
MISSING_TOKENS = ("", "NA", "N/A", "NULL")
UNKNOWN_STAFF = "nan"

# Spark's casts accept values that are invalid in an export ("2d", "NaN", a bare year, a time zone),
# so cells are validated against these patterns before casting.
_NON_DECIMAL_CHAR_PATTERN = r"[^0-9.eE+-]"
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_MONTH_FIRST_PATTERN = (
    r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:0?[1-9]|1[0-2]):\d\d:\d\d [AP]M\z"
)


def is_missing(cell: Column) -> Column:
    """Return whether the cell is null or a missing-value token."""
    return cell.isNull() | cell.isin(*MISSING_TOKENS)


def to_text(cell: Column) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    return when(~cell.isin(*MISSING_TOKENS), cell)


def to_staff(cell: Column, unknown: str = UNKNOWN_STAFF) -> Column:
    """Replace missing staff names with `unknown`, so they group and join under a single key."""
    return coalesce(to_text(cell), lit(unknown))


def to_number(cell: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    text = trim(cell)
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    finite_value = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(~text.rlike(_NON_DECIMAL_CHAR_PATTERN), finite_value)


def to_wall_clock(cell: Column, other_layouts: Sequence[str] = ()) -> Column:
    """A time written like `2024-03-05 15:04:07`, `2024-03-05T15:04:07` or `3/5/2024 3:04:07 PM`.

    `other_layouts` are Spark datetime patterns to try after these. The value never passes through
    the session's time zone, where a daylight saving gap would move it.
    """
    text = trim(cell)
    month_first = when(text.rlike(_MONTH_FIRST_PATTERN), _parse_month_first(text))
    year_first = when(text.rlike(_YEAR_FIRST_PATTERN), text.try_cast("timestamp_ntz"))
    parsed = when(text.endswith("M"), month_first).otherwise(year_first)
    return coalesce(parsed, *(_parse_with_format(text, fmt) for fmt in other_layouts))


def _parse_with_format(text: Column, fmt: str) -> Column:
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{fmt} X"))
    return from_wall_seconds(unix_seconds(utc_timestamp))


def _parse_month_first(text: Column) -> Column:
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_and_time = substring_index(substring_index(text, "/", -1), " ", 2)
    year_first = overlay(year_and_time, concat(lit("-"), month_and_day), 5, 0)
    am_pm_offset = text.endswith("PM").cast("int") - text.contains(" 12:").cast("int")
    return year_first.try_cast("timestamp_ntz") + am_pm_offset * interval(12 * HOUR)
