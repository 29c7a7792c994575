"""Tests for the scorecard business rules, using inputs small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    collect_by_staff,
    checkout,
    make_donation_row,
    make_fee_row,
    leaver,
    collect_sorted_tuples,
)
from tillscore.operators.scoring import with_coaching, with_rates
from tillscore.operators.speed import TOTALS_SCHEMA, with_speed_metrics
from tillscore.plans import queries
from tillscore.plans.sheets import build_one_sheet
from tillscore.settings import ReportSettings

PEAK_TIME = "2024-03-05 16:00:00"


def test_overall_scorecard_end_to_end(spark, land):
    staff_stats = {"Ada": (1, 0), "Bo": (1.75, 1), "Cy": (3, 2), "Di": (0.5, 10)}
    input_dir = land(
        checkouts=[
            checkout(name, minutes) for name, (minutes, _) in staff_stats.items()
        ]
        * 100
        + [checkout("New", 1)],
        fee_lines=[
            make_fee_row(name, f"r{n}")
            for name, (_, count) in staff_stats.items()
            for n in range(count)
        ]
        + [
            make_fee_row("New"),
            make_fee_row("New"),
            make_fee_row("Fees Only"),
            make_donation_row("Ada"),
        ],
    )
    assert collect_sorted_tuples(queries.overall_scorecard(spark, input_dir)) == [
        ("Ada", 100, "1:00", 100.0, "Green", 0, 0.0, 0.0, "Low", "raise_enrolment"),
        ("Bo", 100, "1:45", 0.0, "Yellow", 1, 1.0, 0.01, "Mid", "improve_both"),
        ("Cy", 100, "3:00", 0.0, "Red", 2, 2.0, 0.02, "Mid", "improvement_plan"),
        ("Di", 100, "0:30", 100.0, "Green", 10, 10.0, 0.1, "High", "mentor"),
        ("New", 1, "1:00", 100.0, "Gray", 1, 100.0, 1.0, "High", "insufficient_data"),
    ]
    (thresholds,) = queries.thresholds_report(spark, input_dir).collect()
    assert (thresholds.p25, thresholds.p75) == (0.75, 4.0)
    assert abs(datetime.now() - thresholds.generated_at) < timedelta(minutes=5)


def test_thresholds_of_empty_tables_are_zero(spark, land):
    assert collect_sorted_tuples(
        queries.thresholds_report(spark, land()), "p25", "p75"
    ) == [(0.0, 0.0)]


def test_unparseable_duration_counts_as_checkout_outside_target(spark, land):
    rows = [
        checkout("Half", 1),
        checkout("Half", "open"),
        *[checkout("None", None)] * 30,
    ]
    assert collect_sorted_tuples(
        queries.speed_by_staff(spark, land(checkouts=rows))
    ) == [
        ("Half", 2, 60.0, "1:00", 50.0, "Gray"),
        ("None", 30, None, "", 0.0, "Red"),
    ]


def test_missing_staff_names_share_one_key_across_exports(spark, land):
    input_dir = land(
        checkouts=[checkout(None), checkout("N/A")], fee_lines=[make_fee_row("")]
    )
    scorecard_df = queries.overall_scorecard(spark, input_dir)
    assert collect_sorted_tuples(scorecard_df, "staff", "txns", "acquisitions") == [
        ("nan", 2, 1)
    ]


def test_other_order_types_count_only_without_in_store_sales(spark, land):
    rows = [
        checkout("Ada", order_type="Pickup"),
        checkout("Bo", order_type="In-Store NonStop"),
    ]
    assert collect_sorted_tuples(
        queries.counted_checkouts(spark, land(checkouts=rows)), "staff"
    ) == [("Ada",)]

    former_staff_sale_dir = land(
        checkouts=[*rows, checkout("Gone")], former_staff=[leaver("gone")]
    )
    assert queries.overall_scorecard(spark, former_staff_sale_dir).isEmpty()


def test_peak_hours_cover_full_hours_and_are_configurable(spark, land):
    times = ["14:59:59", "15:00:00", "19:59:59", "20:00:00", "junk"]
    input_dir = land(
        checkouts=[checkout(time, at=f"2024-03-05 {time}") for time in times]
    )

    def get_peak_staff(**settings):
        return sorted(
            collect_by_staff(
                queries.peak_scorecard(spark, input_dir, ReportSettings(**settings))
            )
        )

    assert get_peak_staff() == ["15:00:00", "19:59:59"]
    assert get_peak_staff(peak_hours=(20, 14)) == ["14:59:59", "20:00:00"]
    assert get_peak_staff(peak_hours=()) == []


def test_peak_counts_all_fee_types_for_staff_with_any_signup(spark, land):
    input_dir = land(
        checkouts=[checkout(name, at=PEAK_TIME) for name in ("Ada", "Bo")],
        fee_lines=[
            make_fee_row("Ada", None, None),
            *(make_donation_row(n, "2", PEAK_TIME) for n in ("Ada", "Bo")),
        ],
    )
    default_df = queries.peak_scorecard(spark, input_dir)
    assert collect_sorted_tuples(default_df, "staff", "acquisitions") == [
        ("Ada", 1),
        ("Bo", 0),
    ]
    programme_only_df = queries.peak_scorecard(
        spark, input_dir, ReportSettings(peak_fees="programme")
    )
    assert collect_sorted_tuples(programme_only_df, "staff", "acquisitions") == [
        ("Ada", 0),
        ("Bo", 0),
    ]


def test_target_seconds_affects_pct_within_target_but_not_tier_thresholds(spark, land):
    input_dir = land(checkouts=[checkout(minutes=1.25)] * 5)
    scorecard_df = queries.overall_scorecard(
        spark, input_dir, ReportSettings(target_seconds=60, min_txns=5)
    )
    assert collect_sorted_tuples(scorecard_df, "pct_within_target", "speed_tier") == [
        (0.0, "Green")
    ]


@pytest.mark.parametrize("dayparts", [{"night": [23, 24]}, {"overall": [1]}])
def test_invalid_dayparts_are_rejected(spark, land, dayparts):
    with pytest.raises(ValueError):
        queries.daypart_scorecards(spark, land(), dayparts)


def test_one_sheet_with_realistic_counts_and_rates_near_thresholds(spark):
    expected = [
        (14, "1:15", "71.4%", "Gray", 0, "0.000", "0.00%", "Low", "#eceff1"),
        (3447, "1:34", "71.5%", "Green", 5, "0.145", "0.15%", "Mid", "#e8f8f5"),
        (1505, "1:29", "67.4%", "Green", 1, "0.066", "0.07%", "Mid", "#e8f8f5"),
        (2729, "1:25", "74.0%", "Green", 1, "0.037", "0.04%", "Low", "#e8f8f5"),
        (6752, "2:21", "42.6%", "Red", 69, "1.022", "1.02%", "High", "#f5b7b1"),
        (208, "2:00", "45.2%", "Red", 0, "0.000", "0.00%", "Low", "#f5b7b1"),
        (445, "1:30", "64.0%", "Yellow", 5, "1.124", "1.12%", "High", "#fcf3cf"),
        (2760, "1:52", "65.3%", "Yellow", 4, "0.145", "0.14%", "Mid", "#fef5e7"),
        (2512, "2:07", "60.0%", "Yellow", 1, "0.040", "0.04%", "Mid", "#fef5e7"),
        (3077, "1:31", "69.6%", "Yellow", 1, "0.032", "0.03%", "Low", "#fef5e7"),
    ]

    def make_totals_row(txns, avg_mmss, pct_within_target, _tier, acquisitions, *_):
        minutes, seconds = map(int, avg_mmss.split(":"))
        within_target = round(float(pct_within_target.rstrip("%")) * txns / 100)
        total_seconds = (minutes * 60 + seconds + 0.5) * txns
        return (
            str(txns),
            txns,
            txns,
            within_target,
            total_seconds,
            acquisitions,
            0.039,
            0.3,
        )

    schema = f"staff string, {TOTALS_SCHEMA}, acquisitions long, p25 double, p75 double"
    totals_df = spark.createDataFrame(
        sorted(make_totals_row(*row) for row in expected), schema
    )
    sheet_df = build_one_sheet(with_coaching(with_rates(with_speed_metrics(totals_df))))
    assert sheet_df.drop("sheet_row", "staff", "recommendation").collect() == expected
