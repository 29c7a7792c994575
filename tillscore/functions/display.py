"""Column expressions that format values for display."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_string,
    lit,
    lpad,
    pmod,
    replace,
    when,
)

# Default message for each coaching code.
RECOMMENDATION_TEXT = {
    "mentor": "Strong on both counts. Ask them to coach a colleague every week.",
    "raise_enrolment": "Quick at the till. Offer the programme to all; aim for one more a shift.",
    "trim_time": "Signs people up well. Prepare the till to save a few seconds on each sale.",
    "improve_both": "Work on pace and on the offer, watch a mentor, and review after a week.",
    "speed_training": "Signs people up but holds the queue. Book register practice.",
    "improvement_plan": "Behind on both. Start a supervised plan and escalate after two weeks.",
    "insufficient_data": "Too few checkouts to rate. Look again in the next report.",
    "manual_review": "No rule fits. Look at this case by hand.",
}

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#39;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def mmss(seconds: Column) -> Column:
    """Floor seconds and format as `m:ss`: 3700 -> "61:40", -20 -> "-1:40", null/infinity -> ""."""
    remainder = pmod(seconds, lit(60.0))
    minutes = ((seconds - remainder) / 60).try_cast("decimal(38, 0)").cast("string")
    text = concat(minutes, lit(":"), lpad(floor(remainder).cast("string"), 2, "0"))
    return coalesce(text, lit(""))


def format_decimal(value: Column, digits: int) -> Column:
    """Format a number with `digits` decimal places and no thousands separators."""
    return when(value.isNotNull(), format_string(f"%.{digits}f", value))


def format_percent(value: Column, digits: int) -> Column:
    """Format a percentage with a percent sign, such as "71.5%"."""
    return concat(format_decimal(value, digits), lit("%"))


def advice_text(
    code: Column, wording: Mapping[str, str] = RECOMMENDATION_TEXT
) -> Column:
    """Look up the message for a coaching code in `wording`, falling back to the code itself."""
    return coalesce(*(when(code == key, text) for key, text in wording.items()), code)


def html_escape(text: Column) -> Column:
    """Escape HTML special characters, tabs and line breaks, keeping the markup on one line."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
