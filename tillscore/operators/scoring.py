"""Derive rates, thresholds, tiers and coaching from speed totals and sign-up counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, percentile

from tillscore.functions.metrics import conversion, per_100
from tillscore.functions.tiers import acquisition_tier, recommendation
from tillscore.operators.dayparts import OVERALL
from tillscore.operators.former_staff import drop_former_staff
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.speed import TOTALS_COLUMNS, with_speed_metrics
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.workspace import materialise

REPORT_COLUMNS = (
    "staff",
    "txns",
    "avg_mmss",
    "pct_within_target",
    "speed_tier",
    "acquisitions",
    "per_100",
    "conversion",
    "acq_tier",
    "recommendation",
)


@dataclass(frozen=True)
class Scorecards:
    """The reports from one run. Reading them does not rescan the source exports.

    Attributes:
        rows: One row per scope, `report` and staff member, with every column used in scoring.
        thresholds: p25 and p75, one row per scope.
        scope: Grouping columns that define independently scored populations, such as store or week.
    """

    rows: DataFrame
    thresholds: DataFrame
    scope: tuple[str, ...] = ()

    def report(self, name: str = OVERALL, *extra_cols: str) -> DataFrame:
        """Return one report with its published columns, followed by any `extra_cols`."""
        return self.rows.filter(col("report") == name).select(
            *self.scope, *REPORT_COLUMNS, *extra_cols
        )

    def all_reports(self) -> DataFrame:
        """Return all reports in one DataFrame, with the thresholds on every row."""
        return self.rows.select(*self.scope, "report", *REPORT_COLUMNS, "p25", "p75")


def join_signups(speed_df: DataFrame, signups_df: DataFrame) -> DataFrame:
    """Left-join `acquisitions` onto the speed totals, defaulting to 0.

    All other columns of `signups_df` are join keys. Names must match exactly, and staff who appear
    only in the fee export are dropped.
    """
    join_keys = [column for column in signups_df.columns if column != "acquisitions"]
    return speed_df.join(signups_df, join_keys, "left").fillna({"acquisitions": 0})


def with_rates(df: DataFrame) -> DataFrame:
    """Add `per_100` and `conversion`, each rounded independently."""
    count_cols = col("acquisitions"), col("txns")
    return df.withColumns(
        {"per_100": per_100(*count_cols), "conversion": conversion(*count_cols)}
    )


def filter_eligible(df: DataFrame, settings: ReportSettings = DEFAULTS) -> DataFrame:
    """Keep staff with enough checkouts to be rated and to count towards the thresholds."""
    return df.filter(col("txns") >= settings.min_txns)


def compute_quartiles(rates_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the exact, interpolated p25 and p75 of `per_100`; 0 for empty input with no scope.

    Staff are pre-aggregated into a histogram of rates, and only the histogram goes to a single
    task. Rates have three decimals, so the range 0 to 100 has at most 100,001 distinct values
    regardless of headcount.
    """
    quartiles = coalesce(
        percentile("per_100", [0.25, 0.75], col("count")), lit([0.0, 0.0])
    )
    histogram_df = rates_df.groupBy(*scope, "per_100").count()
    return histogram_df.groupBy(*scope).agg(
        quartiles[0].alias("p25"), quartiles[1].alias("p75")
    )


def with_thresholds(
    df: DataFrame, thresholds_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add p25 and p75 to every row; both are 0 in a scope with no eligible staff."""
    if scope:
        return skew_safe_join(df, thresholds_df, scope).fillna({"p25": 0.0, "p75": 0.0})
    quartiles = thresholds_df.first()
    return df.withColumns({"p25": lit(quartiles.p25), "p75": lit(quartiles.p75)})


def with_coaching(df: DataFrame) -> DataFrame:
    """Add `acq_tier` and `recommendation` to rows with a rate, thresholds and a speed tier."""
    return df.withColumn(
        "acq_tier", acquisition_tier(col("per_100"), col("p25"), col("p75"))
    ).withColumn("recommendation", recommendation(col("speed_tier"), col("acq_tier")))


def score(
    counts_df: DataFrame, settings: ReportSettings = DEFAULTS, scope: Sequence[str] = ()
) -> Scorecards:
    """Score speed totals and acquisitions, given one row per scope, staff member and `report`.

    Without a `report` column, all rows belong to the overall report. Every report is scored against
    the overall thresholds of its scope.
    """
    if "report" not in counts_df.columns:
        counts_df = counts_df.withColumn("report", lit(OVERALL))
    rates_df = with_rates(materialise(counts_df, "staff-counts"))
    thresholds_df = compute_quartiles(
        filter_eligible(rates_df.filter(col("report") == OVERALL), settings), scope
    )
    metrics_df = with_thresholds(
        with_speed_metrics(rates_df, settings), thresholds_df, scope
    )
    return Scorecards(with_coaching(metrics_df), thresholds_df, tuple(scope))


def rescore_without_former_staff(
    cards: Scorecards, former_staff_df: DataFrame, settings: ReportSettings = DEFAULTS
) -> Scorecards:
    """Rescore a run, excluding staff who have since left. Remaining staff keep their counts."""
    counts_df = cards.rows.select(
        *cards.scope, "report", "staff", *TOTALS_COLUMNS, "acquisitions"
    )
    return score(drop_former_staff(counts_df, former_staff_df), settings, cards.scope)
