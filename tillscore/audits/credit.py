"""Sign-up attribution audits. The scorecard joins sign-ups to staff by name only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tillscore.operators.filters import filter_signup_lines, with_drop_reason
from tillscore.operators.former_staff import mark_former_staff, with_name_key
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.signups import count_signups
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

_RECEIPT_KEYS = ["store_id", "receipt_id"]


def find_signups_without_scorecard(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Return current staff with sign-ups but no counted checkouts, and the likely cause."""
    checkout_counts = materialise(
        with_drop_reason(checkouts, settings)
        .groupBy("staff")
        .agg(count_if(col("dropped_by").isNull()).alias("txns")),
        "till-names",
    )
    suggestions = (
        with_name_key(checkout_counts.filter(col("txns") > 0))
        .groupBy("name_key")
        .agg(min_by("staff", struct(-col("txns"), "staff")).alias("suggested_staff"))
    )
    unscored_staff = (
        count_signups(fee_lines)
        .join(checkout_counts, "staff", "left")
        .filter(coalesce("txns", lit(0)) == 0)
    )
    current_staff = mark_former_staff(unscored_staff, former_staff).filter(
        ~col("is_former")
    )
    cause = (
        when(col("suggested_staff").isNotNull(), "spelling")
        .when(col("txns").isNotNull(), "filtered_out")
        .otherwise("no_checkouts")
    )
    return skew_safe_join(current_staff, suggestions, ["name_key"]).select(
        "staff", "acquisitions", cause.alias("cause"), "suggested_staff"
    )


def reconcile_signups(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Reconcile each credited sign-up against checkouts with the same store and receipt ID.

    Checkouts are aggregated to one row per join key first, so a placeholder receipt ID shared by
    many sales cannot cause a many-to-many join.
    """
    signup_keys = [*_RECEIPT_KEYS, "staff"]
    signups = materialise(
        filter_signup_lines(fee_lines).select(*signup_keys).distinct(), "signups"
    )
    signup_checkouts = materialise(
        skew_safe_join(
            with_drop_reason(checkouts, settings), signups, _RECEIPT_KEYS, "left_semi"
        )
        .groupBy(*signup_keys)
        .agg(bool_or(col("dropped_by").isNull()).alias("passes_rules")),
        "signup-checkouts",
    )
    receipt_staff = signup_checkouts.groupBy(*_RECEIPT_KEYS).agg(
        F.min("staff").alias("rung_by")
    )
    joined = skew_safe_join(
        signups.join(signup_checkouts, signup_keys, "left"),
        receipt_staff,
        _RECEIPT_KEYS,
    )
    is_same_staff = col("passes_rules").isNotNull()
    status = (
        when(col("passes_rules") & ~col("is_former"), "confirmed")
        .when(is_same_staff, "not_counted")
        .when(col("rung_by").isNotNull(), "other_staff")
        .otherwise("no_checkout")
    )
    return mark_former_staff(joined, former_staff).select(
        *signup_keys,
        status.alias("status"),
        when(~is_same_staff, col("rung_by")).alias("checkout_staff"),
    )
