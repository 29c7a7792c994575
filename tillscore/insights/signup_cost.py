"""Estimate the time that a loyalty sign-up adds to a checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, try_divide, when

from tillscore.operators.filters import (
    apply_channel_rules,
    filter_valid_duration,
    filter_signup_lines,
)
from tillscore.operators.former_staff import drop_former_staff
from tillscore.operators.joins import skew_safe_join
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

_RECEIPT_KEYS = ["store_id", "receipt_id"]


def compute_time_net_of_signups(
    checkouts: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Compute mean duration per staff member with a sign-up, without one, and net of sign-up cost.

    The cost is estimated from within-staff differences, so it is not inflated if slower staff
    happen to have higher sign-up rates. The differences are inverse-variance weighted.
    """
    signups = materialise(
        filter_signup_lines(fee_lines).select(*_RECEIPT_KEYS).distinct(), "signups"
    )
    valid_checkouts = filter_valid_duration(
        apply_channel_rules(checkouts, settings).dropna(subset="receipt_id")
    )
    labelled = skew_safe_join(
        valid_checkouts, signups.withColumn("signed_up", lit(True)), _RECEIPT_KEYS
    )
    has_signup = col("signed_up").isNotNull()
    seconds = col("seconds")
    staff_stats = labelled.groupBy("staff").agg(
        count_if(has_signup).alias("signup_txns"),
        count_if(~has_signup).alias("other_txns"),
        avg(when(has_signup, seconds)).alias("signup_avg_seconds"),
        avg(when(~has_signup, seconds)).alias("other_avg_seconds"),
        avg(seconds).alias("avg_seconds"),
    )
    active_staff_stats = materialise(
        drop_former_staff(staff_stats, former_staff), "signup-times"
    )

    signup_share = col("signup_txns") / (col("signup_txns") + col("other_txns"))
    weight = signup_share * col("other_txns")
    mean_diff = col("signup_avg_seconds") - col("other_avg_seconds")
    cost_seconds = (
        active_staff_stats.agg(
            try_divide(F.sum(weight * mean_diff), F.sum(weight))
        ).first()[0]
        or 0.0
    )
    return active_staff_stats.withColumns(
        {
            "cost_seconds": lit(cost_seconds),
            "net_avg_seconds": col("avg_seconds") - cost_seconds * signup_share,
        }
    ).drop("avg_seconds")
