"""Configurable business rules and their defaults."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

PEAK_FEE_MODES = ("all", "programme")


def validate_hours(hours: Iterable[int]) -> tuple[int, ...]:
    """Return the hours sorted and deduplicated. Raise ValueError unless all are integers 0-23."""
    hours = list(hours)
    invalid = [hour for hour in hours if hour not in range(24)]
    if invalid:
        raise ValueError(f"hours must be whole numbers from 0 to 23, got {invalid}")
    return tuple(sorted({int(hour) for hour in hours}))


@dataclass(frozen=True)
class ReportSettings:
    """Checkout filters, speed thresholds and peak-hour settings for a report.

    Attributes:
        target_seconds: Maximum checkout duration that meets the target. Affects only the
            within-target share; tier thresholds are configured separately.
        min_txns: Staff with fewer checkouts are rated Gray and excluded from the quartiles.
        green_mean, green_share: Green requires a mean duration of at most `green_mean` seconds or
            a within-target percentage of at least `green_share`.
        yellow_mean, yellow_share: The equivalent thresholds for Yellow.
        peak_hours: Whole hours of the day, so 19 covers up to 19:59:59.
        peak_fees: With "all", every peak-hour receipt with a fee or donation counts as a peak
            acquisition for staff with at least one sign-up. "programme" counts sign-ups only.
        delivery_word, in_store_word: Keywords matched case-insensitively in the order type.
        non_stop_words: Keywords matched in all order columns, separated by optional whitespace.
        rows_per_page: Number of staff rows per web page.
    """

    target_seconds: float = 90.0
    min_txns: int = 30
    green_mean: float = 90.0
    green_share: float = 70.0
    yellow_mean: float = 120.0
    yellow_share: float = 50.0
    peak_hours: tuple[int, ...] = (15, 16, 17, 18, 19)
    peak_fees: str = "all"
    delivery_word: str = "delivery"
    in_store_word: str = "in-store"
    non_stop_words: tuple[str, ...] = ("non", "stop")
    rows_per_page: int = 100

    def __post_init__(self) -> None:
        object.__setattr__(self, "peak_hours", validate_hours(self.peak_hours))
        if self.rows_per_page < 1:
            raise ValueError(
                f"rows_per_page must be positive, got {self.rows_per_page}"
            )
        if self.peak_fees not in PEAK_FEE_MODES:
            raise ValueError(
                f"peak_fees must be one of {PEAK_FEE_MODES}, got {self.peak_fees!r}"
            )


DEFAULTS = ReportSettings()
