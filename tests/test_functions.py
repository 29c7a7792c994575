"""Edge case tests for column expressions."""

import math
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, struct

from tillscore.functions import cells, channels, clock, display, metrics, tiers
from tillscore.functions.names import name_key
from tillscore.settings import ReportSettings


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input, or tuple of inputs, to its expected value."""

    def assert_expression(expression, schema, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        df = spark.createDataFrame(inputs, schema)
        results = df.select(expression(*map(col, df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_expression


def combine_as_struct(*expressions):
    return lambda *columns: struct(
        *(expression(*columns) for expression in expressions)
    )


def test_to_staff_matches_null_tokens_exactly(check):
    cases = {None: "nan", "": "nan", "NA": "nan", "N/A": "nan", "NULL": "nan"}
    check(
        cells.to_staff, "cell string", {**cases, " NA": " NA", "null": "null", " ": " "}
    )
    check(
        lambda cell: cells.to_staff(cell, "unsigned"), "cell string", {"NA": "unsigned"}
    )


def test_to_number_parses_only_finite_decimals(check):
    invalid = [
        "1,35",
        "2d",
        "1f",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1:30",
        "$5",
        ".",
        "1\n",
        "\t1",
    ]
    valid = {
        "1.5": 1.5,
        " .75  ": 0.75,
        "+1.": 1.0,
        "-5E-2": -0.05,
        "0": 0.0,
        "1e300": 1e300,
    }
    check(
        cells.to_number,
        "cell string",
        {**valid, **dict.fromkeys([*invalid, "١", None])},
    )


def test_to_wall_clock_parses_only_supported_formats(check):
    valid = {
        "2024-03-05 15:04:07": datetime(2024, 3, 5, 15, 4, 7),
        " 2024-03-05T15:04:07 ": datetime(2024, 3, 5, 15, 4, 7),
        "3/5/2024 3:04:07 PM": datetime(2024, 3, 5, 15, 4, 7),
        "12/31/2024 12:00:00 AM": datetime(2024, 12, 31),
        "02/29/2024 12:12:12 PM": datetime(2024, 2, 29, 12, 12, 12),
        "3/10/2024 2:30:00 AM": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        *[
            "2024",
            "2024-03-05",
            "2024-03-05 15:04",
            "2024-03-05 15:04:07Z",
            "pending",
            None,
        ],
        *["2023-02-29 10:00:00", "2024-03-05 24:00:00", "2024-03-05 23:59:60"],
        *["0000-01-01 00:00:00", "13/1/2024 1:00:00 PM", "3/5/2024 0:04:07 AM"],
        *["3/5/2024 15:04:07 PM", "3/5/2024 3:04:07"],
    ]
    check(cells.to_wall_clock, "cell string", {**valid, **dict.fromkeys(invalid)})


def test_to_wall_clock_accepts_additional_formats(check):
    cases = {
        "10.03.2024 02:30": datetime(2024, 3, 10, 2, 30),
        "2024-03-05 15:04:07": datetime(2024, 3, 5, 15, 4, 7),
        "31.02.2024 02:30": None,
    }
    check(
        partial(cells.to_wall_clock, other_layouts=["dd.MM.yyyy HH:mm"]),
        "cell string",
        cases,
    )


def test_calendar_arithmetic_ignores_daylight_saving(check):
    def extract_time_fields(cell):
        ts = cells.to_wall_clock(cell)
        return struct(
            clock.to_wall_seconds(ts), clock.hour_of_week(ts), clock.to_week_start(ts)
        )

    cases = {
        "1970-01-01 00:00:01": (1, 72, date(1969, 12, 29)),
        "2024-03-10 02:00:00": (1_710_036_000, 146, date(2024, 3, 4)),
        "2024-03-11 00:00:00": (1_710_115_200, 0, date(2024, 3, 11)),
    }
    check(extract_time_fields, "cell string", cases)


def test_name_key_normalises_names(check):
    cases = {
        "Ada Lane": "ada lane",
        " José O'Neil-X. ": "josé oneilx",
        "A B .": "a b ",
        " A \tB\n": "a b",
        "Zoë_2": "zoe_2",
        "ЗОЯ": "зоя",
        "???": "",
        None: "",
    }
    check(name_key, "name string", cases)


def test_is_non_stop_matches_any_order_column(check):
    cases = {
        ("NONSTOP", None, None): True,
        (None, "Cannon  Stop", None): True,
        ("In-Store", "Web", "non\tstop"): True,
        ("Non-Stop", None, None): False,
        ("non", None, "stop"): False,
        (None, None, None): False,
    }
    schema = "order_type string, order_source string, order_method string"
    check(lambda *_: channels.is_non_stop(), schema, cases)
    custom_settings = ReportSettings(non_stop_words=("fast", "lane"))
    cases = {(None, "FastLane", None): True, (None, "non stop", None): False}
    check(lambda *_: channels.is_non_stop(custom_settings), schema, cases)


def test_rates_round_scaled_double_half_to_even(check):
    cases = {
        (1, 32): (3.125, 0.0312),
        (17, 800): (2.125, 0.0213),
        (5, 3447): (0.145, 0.0015),
        (4, 2760): (0.145, 0.0014),
        (3, 2): (150.0, 1.5),
        (1, 0): (None, 0.0),
    }
    check(
        combine_as_struct(metrics.per_100, metrics.conversion),
        "acquisitions long, txns long",
        cases,
    )


def test_mean_seconds_snaps_to_whole_second_within_tolerance(check):
    cases = {(269.9999999999, 3): 90.0, (271.5, 3): 90.5, (0.0, 0): None}
    check(metrics.mean_seconds, "total double, timed long", cases)


def test_mmss_floors_minutes_and_seconds(check):
    cases = {
        90.5: "1:30",
        59.999: "0:59",
        3700.0: "61:40",
        -20.0: "-1:40",
        0.0: "0:00",
        None: "",
    }
    extreme_cases = {6e21: "100000000000000000000:00", math.inf: "", math.nan: ""}
    check(display.mmss, "seconds double", {**cases, **extreme_cases})


def test_speed_tier_thresholds(check):
    cases = {
        (29, 60.0, 100.0): "Gray",
        (30, 90.0, 0.0): "Green",
        (30, 600.0, 70.0): "Green",
        (30, 90.5, 69.9): "Yellow",
        (30, 120.0, 0.0): "Yellow",
        (30, 600.0, 50.0): "Yellow",
        (30, 120.5, 49.9): "Red",
        (30, None, 0.0): "Red",
    }
    check(tiers.speed_tier, "txns long, mean double, share double", cases)


def test_acquisition_tier_thresholds(check):
    cases = {
        (4.0, 0.75, 4.0): "High",
        (0.3, 0.1, 0.1 + 0.2): "High",
        (0.75, 0.75, 4.0): "Mid",
        (0.749, 0.75, 4.0): "Low",
        (0.0, 0.0, 0.0): "High",
        (None, 0.0, 0.0): "Low",
    }
    check(tiers.acquisition_tier, "rate double, p25 double, p75 double", cases)


def test_recommendation_and_colour_by_tier_pair(check):
    cases = {
        ("Green", "High"): ("mentor", "#d5f5e3"),
        ("Green", "Low"): ("raise_enrolment", "#e8f8f5"),
        ("Yellow", "High"): ("trim_time", "#fcf3cf"),
        ("Yellow", "Mid"): ("improve_both", "#fef5e7"),
        ("Red", "High"): ("speed_training", "#f5b7b1"),
        ("Red", "Mid"): ("improvement_plan", "#f5b7b1"),
        ("Gray", None): ("insufficient_data", "#eceff1"),
        ("Green", None): ("manual_review", "#e8f8f5"),
        ("Blue", "High"): ("manual_review", "#eceff1"),
    }
    check(
        combine_as_struct(tiers.recommendation, tiers.colour),
        "speed string, acquisition string",
        cases,
    )


def test_advice_text_accepts_custom_wording(check):
    custom_advice_text = partial(display.advice_text, wording={"mentor": "Teach."})
    check(
        custom_advice_text,
        "code string",
        {"mentor": "Teach.", "trim_time": "trim_time"},
    )


@pytest.mark.parametrize(
    "bad", [{"peak_hours": (24,)}, {"peak_hours": (-1,)}, {"peak_fees": "x"}]
)
def test_settings_reject_invalid_values(bad):
    with pytest.raises(ValueError):
        ReportSettings(**bad)
