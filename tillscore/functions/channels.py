"""Predicates on checkout and fee line labels. Each returns false, not null, for a null label."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower

from tillscore.settings import DEFAULTS, ReportSettings

ORDER_COLUMNS = ("order_type", "order_source", "order_method")

# A fee whose name contains this substring is a loyalty programme sign-up.
PROGRAMME_NAME = "frequent flyer"


def contains_ignore_case(label: Column, substring: str) -> Column:
    """Return whether the label contains the substring, ignoring case."""
    return coalesce(lower(label).contains(substring.lower()), lit(False))


def is_delivery(settings: ReportSettings = DEFAULTS) -> Column:
    """Return whether the order type indicates a delivery."""
    return contains_ignore_case(col("order_type"), settings.delivery_word)


def is_in_store(settings: ReportSettings = DEFAULTS) -> Column:
    """Return whether the order type indicates an in-store sale."""
    return contains_ignore_case(col("order_type"), settings.in_store_word)


def is_non_stop(settings: ReportSettings = DEFAULTS) -> Column:
    """Return whether the order type, source or method matches the non-stop channel."""
    labels = concat_ws("|", *ORDER_COLUMNS)
    pattern = "(?i)" + r"\p{IsWhite_Space}*".join(
        map(re.escape, settings.non_stop_words)
    )
    # The substring check short-circuits the regex for most rows.
    return contains_ignore_case(labels, settings.non_stop_words[-1]) & labels.rlike(
        pattern
    )
