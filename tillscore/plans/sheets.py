"""One-sheets: scorecards sorted, formatted and coloured for display."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillscore.concurrency import run_concurrently
from tillscore.functions.display import format_decimal, format_percent
from tillscore.functions.tiers import colour
from tillscore.operators.dayparts import OVERALL, PEAK
from tillscore.operators.ordering import with_row_number
from tillscore.operators.scoring import Scorecards

# Sheet columns in display order, mapped to their headings on the web page.
HEADINGS = {
    "staff": "Staff",
    "txns": "Checkouts",
    "avg_mmss": "Mean time",
    "pct_text": "Within target",
    "speed_tier": "Speed",
    "acquisitions": "Sign-ups",
    "per_100_text": "Per 100",
    "conversion_text": "Conversion",
    "acq_tier": "Sign-up tier",
    "recommendation": "Advice",
}


def sheet_sort_keys() -> list[Column]:
    """Return ascending sort keys: speed tier name, negated sign-up rate, then staff name."""
    return [col("speed_tier"), -col("per_100"), col("staff")]


def with_display_text(scorecard: DataFrame) -> DataFrame:
    """Add formatted text columns for the rounded metrics, and the row colour."""
    return scorecard.withColumns(
        {
            "pct_text": format_percent(col("pct_within_target"), 1),
            "per_100_text": format_decimal(col("per_100"), 3),
            "conversion_text": format_percent(col("conversion") * 100, 2),
            "colour": colour(col("speed_tier"), col("acq_tier")),
        }
    )


def build_one_sheet(scorecard: DataFrame, *extra_cols: str) -> DataFrame:
    """Format a scorecard for display, sorted by `sheet_row` and including any `extra_cols`."""
    numbered = with_row_number(scorecard, sheet_sort_keys(), "sheet_row")
    return with_display_text(numbered).select(
        "sheet_row", *HEADINGS, "colour", *extra_cols
    )


def build_manager_sheets(
    cards: Scorecards, progress: DataFrame
) -> dict[str, DataFrame]:
    """Build the overall and peak one-sheets. The peak sheet also has a `progress` column."""
    peak = cards.report(PEAK).join(
        progress.select("staff", "progress"), "staff", "left"
    )
    overall_sheet, peak_sheet = run_concurrently(
        peak.sparkSession,
        lambda: build_one_sheet(cards.report(OVERALL)),
        lambda: build_one_sheet(peak, "progress"),
    )
    return {OVERALL: overall_sheet, PEAK: peak_sheet}


def union_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sheets from `build_manager_sheets`, labelling each row with its `report`."""
    overall, peak = (
        sheets[name].withColumn("report", lit(name)) for name in (OVERALL, PEAK)
    )
    *leading_cols, recommendation_col = HEADINGS
    combined = overall.unionByName(peak, allowMissingColumns=True)
    return combined.select(
        "report", "sheet_row", *leading_cols, "progress", recommendation_col, "colour"
    )
