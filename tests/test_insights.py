"""Tests for approximate and heuristic analyses."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    checkout,
    make_fee_row,
    run_sql,
    collect_sorted_tuples,
)
from tillscore.insights import queries
from tillscore.insights.queries_sql import PROGRESS_FIGURES_SQL
from tillscore.plans.queries_sql import ONE_SHEET_PEAK_SQL
from tillscore.sources.queries_sql import CLEAN_CHECKOUTS_SQL, CLEAN_FEE_LINES_SQL


def test_progress_metrics_match_sql(spark, folder):
    metrics_df = queries.recent_progress(spark, folder).drop("progress")
    assert_matches_sql(metrics_df, folder, PROGRESS_FIGURES_SQL)


def test_progress_requires_minimum_change_and_sample_size(spark, land):
    baseline_ts = "2024-03-01 23:59:59"
    recent_ts = "2024-03-15 00:00:00"
    cases = {
        "Faster": (30, 1.5, 5, "up"),
        "Slower": (30, 2.5, 5, "down"),
        "Recruits": (30, 2, 20, "up"),
        "Mixed": (30, 2.5, 20, "flat"),
        "Steady": (30, 1.98, 6, "flat"),
        "Too few": (29, 1, 20, "flat"),
    }
    checkouts, fee_lines = [], []
    for name, (txns, minutes, signups, _) in cases.items():
        checkouts += [checkout(name, 2, baseline_ts)] * 30 + [
            checkout(name, minutes, recent_ts)
        ] * txns
        fee_lines += [make_fee_row(name, f"e{n}", baseline_ts) for n in range(5)]
        fee_lines += [make_fee_row(name, f"r{n}", recent_ts) for n in range(signups)]
    report_df = queries.recent_progress(
        spark, land(checkouts=checkouts, fee_lines=fee_lines)
    )
    assert dict(collect_sorted_tuples(report_df, "staff", "progress")) == {
        name: case[-1] for name, case in cases.items()
    }


def test_peak_sheet_with_progress_adds_only_progress_column(spark, awkward_dir):
    sheet_df = queries.peak_sheet_with_progress(spark, awkward_dir)
    assert_matches_sql(sheet_df.drop("progress"), awkward_dir, ONE_SHEET_PEAK_SQL)
    progress_rows = collect_sorted_tuples(
        queries.recent_progress(spark, awkward_dir), "staff", "progress"
    )
    assert set(collect_sorted_tuples(sheet_df, "staff", "progress")) <= set(
        progress_rows
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    durations_sql = f"""
        SELECT store_id, date_trunc('week', completed_at)::DATE, seconds
        FROM ({CLEAN_CHECKOUTS_SQL}) WHERE seconds IS NOT NULL AND completed_at IS NOT NULL"""
    durations_by_group = defaultdict(list)
    for store, week, seconds in map(
        dict.values, run_sql(folder, durations_sql).to_pylist()
    ):
        for key in ((store, week), (store, None), (None, None)):
            durations_by_group[key].append(seconds)

    estimates = queries.approx_duration_percentiles(spark, folder).collect()
    assert len(estimates) == len(durations_by_group)
    for row in estimates:
        values = np.array(durations_by_group[row.store_id, row.week_start])
        assert row.timed_txns == len(values)
        assert values.min() <= row.p50 <= row.p90 <= row.p99 <= values.max()
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1


def test_approx_signup_counts_are_within_tolerance(spark, folder):
    exact_counts_sql = f"""
        SELECT staff, date_trunc('week', fee_at)::DATE AS week, count(*), count(DISTINCT receipt_id)
        FROM ({CLEAN_FEE_LINES_SQL})
        WHERE is_programme AND receipt_id IS NOT NULL AND fee_at IS NOT NULL
        GROUP BY GROUPING SETS (staff, week, ()) HAVING count(*) > 0"""
    rows = map(dict.values, run_sql(folder, exact_counts_sql).to_pylist())
    expected = {(staff, week): counts for staff, week, *counts in rows}

    estimates = queries.approx_signup_counts(spark, folder).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        line_count, receipt_count = expected[row.staff, row.week_start]
        assert row.grain == (
            "staff" if row.staff else "week" if row.week_start else "all"
        )
        assert row.fee_rows == line_count
        assert row.signups == pytest.approx(receipt_count, rel=0.05, abs=2)


def test_fees_are_attributed_to_shifts_within_30_minutes(spark, land):
    checkout_times = ["05 21:40:00", "05 23:40:00", "06 01:40:01"]
    fee_times = [
        "05 21:09:59",
        "05 21:10:00",
        "06 00:10:00",
        "06 00:10:01",
        "06 01:10:01",
    ]
    input_dir = land(
        checkouts=[checkout(at=f"2024-03-{ts}") for ts in checkout_times],
        fee_lines=[make_fee_row(receipt=ts, at=f"2024-03-{ts}") for ts in fee_times],
    )
    shifts = queries.shift_signups(spark, input_dir).orderBy("shift_start").collect()
    assert [row[-3:] for row in shifts] == [(2, 2, None), (1, 1, -1)]
