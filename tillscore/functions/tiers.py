"""Column expressions for speed and acquisition tiers and their recommendations and colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillscore.functions.metrics import TOLERANCE
from tillscore.settings import DEFAULTS, ReportSettings

SPEED_TIERS = ("Gray", "Green", "Yellow", "Red")
RATED_TIERS = ("Green", "Yellow", "Red")
ACQUISITION_TIERS = ("High", "Mid", "Low")

# Speed tier -> (value for the High acquisition tier, value for any other acquisition tier).
RECOMMENDATIONS = {
    "Green": ("mentor", "raise_enrolment"),
    "Yellow": ("trim_time", "improve_both"),
    "Red": ("speed_training", "improvement_plan"),
    "Gray": ("insufficient_data", "insufficient_data"),
}
COLOURS = {
    "Green": ("#d5f5e3", "#e8f8f5"),
    "Yellow": ("#fcf3cf", "#fef5e7"),
    "Red": ("#f5b7b1", "#f5b7b1"),
    "Gray": ("#eceff1", "#eceff1"),
}
MANUAL_REVIEW = "manual_review"


def speed_tier(
    txns: Column, mean: Column, share: Column, settings: ReportSettings = DEFAULTS
) -> Column:
    """Return the best tier whose mean or share threshold is met, or Gray for too few checkouts.

    Pass unrounded values. A null mean does not satisfy any mean threshold.
    """
    return (
        when(txns < settings.min_txns, "Gray")
        .when((mean <= settings.green_mean) | (share >= settings.green_share), "Green")
        .when(
            (mean <= settings.yellow_mean) | (share >= settings.yellow_share), "Yellow"
        )
        .otherwise("Red")
    )


def acquisition_tier(rate: Column, p25: Column, p75: Column) -> Column:
    """Return High if `rate` >= `p75`, Mid if `rate` >= `p25`, otherwise Low (including nulls)."""
    return (
        when(rate >= p75 - TOLERANCE, "High")
        .when(rate >= p25 - TOLERANCE, "Mid")
        .otherwise("Low")
    )


def recommendation(speed: Column, acquisition: Column) -> Column:
    """Return the coaching code for a pair of tiers, or `MANUAL_REVIEW` for an unknown pair."""
    is_known = acquisition.isin(*ACQUISITION_TIERS) | (speed == "Gray")
    code = when(is_known, _lookup_by_tiers(RECOMMENDATIONS, speed, acquisition))
    return coalesce(code, lit(MANUAL_REVIEW))


def colour(speed: Column, acquisition: Column) -> Column:
    """Return a sheet row's background colour. Unknown speed tiers fall back to Gray's colour."""
    return coalesce(
        _lookup_by_tiers(COLOURS, speed, acquisition), lit(COLOURS["Gray"][1])
    )


def _lookup_by_tiers(
    mapping: dict[str, tuple[str, str]], speed: Column, acquisition: Column
) -> Column:
    is_high = acquisition == "High"
    return coalesce(
        *(
            when(speed == tier, when(is_high, high_value).otherwise(default_value))
            for tier, (high_value, default_value) in mapping.items()
        )
    )
