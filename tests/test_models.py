"""Validate the models against brute-force implementations and held-out checkouts."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    collect_by_staff,
    checkout,
    configured,
    make_fee_row,
    run_sql,
    collect_sorted_tuples,
)
from tillscore.models import queries
from tillscore.models.segments import segment_staff
from tillscore.models.smoothing import smooth_rates
from tillscore.plans.queries_sql import (
    COUNTED_CHECKOUTS_SQL,
    DATED_CHECKOUTS_SQL,
    OVERALL_SCORECARD_SQL,
    SPEED_BY_STAFF_SQL,
)
from tillscore.sources.queries_sql import CLEAN_CHECKOUTS_SQL, CLEAN_FEE_LINES_SQL

PLAUSIBLE_CHECKOUTS_SQL = (
    f"FROM ({DATED_CHECKOUTS_SQL}) WHERE seconds BETWEEN 1 AND 1800"
)
EARLY = "2024-03-17 23:59:59"
LATE = "2024-03-18 00:00:00"


def fetch_sql_rows(input_dir, sql):
    return [tuple(row.values()) for row in run_sql(input_dir, sql).to_pylist()]


def test_adjusted_speed_matches_alternating_least_squares(spark, folder):
    hour_expr = "(isodow(completed_at) - 1) * 24 + hour_of_day AS hour"
    pdf = run_sql(
        folder, f"SELECT staff, {hour_expr}, seconds {PLAUSIBLE_CHECKOUTS_SQL}"
    ).to_pandas()
    hour_effect = 0 * pdf.seconds
    for _ in range(300):
        staff_effect = (pdf.seconds - hour_effect).groupby(pdf.staff).transform("mean")
        hour_effect = (pdf.seconds - staff_effect).groupby(pdf.hour).transform("mean")
    by_staff = pdf.assign(level=staff_effect).groupby("staff")
    expected = by_staff.agg({"seconds": ["size", "mean"], "level": "first"}).itertuples(
        name=None
    )
    assert_same_rows(queries.adjusted_speed(spark, folder).collect(), expected)


def test_hour_effects_have_zero_mean_per_connected_component(spark, land):
    observations = [
        ("Both", 1, 10),
        ("Both", 2, 17),
        ("Peak", 2, 17),
        ("Alone", 5, 3),
        ("Alone", 1, 4),
    ]
    rows = [
        checkout(name, minutes, f"2024-03-05 {hour:02}:00:00")
        for name, minutes, hour in observations
    ]
    adjusted_df = queries.adjusted_speed(spark, land(checkouts=rows)).select(
        "staff", "adjusted_seconds"
    )
    assert_same_rows(
        adjusted_df.collect(), [("Alone", 180.0), ("Both", 100.0), ("Peak", 100.0)]
    )


def test_tier_confidence_approximates_row_level_bootstrap(spark, folder):
    confidence_df = queries.speed_tier_confidence(spark, folder)
    rated_staff_sql = (
        f"SELECT staff, txns, speed_tier FROM ({SPEED_BY_STAFF_SQL}) WHERE txns >= 30"
    )
    estimates = confidence_df.collect()
    assert_same_rows(
        [row[:3] for row in estimates], fetch_sql_rows(folder, rated_staff_sql)
    )

    checkouts_by_staff = (
        run_sql(folder, COUNTED_CHECKOUTS_SQL).to_pandas().groupby("staff")
    )
    for estimate in estimates:
        seconds = checkouts_by_staff.get_group(estimate.staff).seconds.to_numpy()
        samples = np.random.default_rng(0).choice(seconds, (600, len(seconds)))
        timed_counts = np.isfinite(samples).sum(axis=1)
        mean = np.where(
            timed_counts,
            np.nansum(samples, axis=1) / np.maximum(timed_counts, 1),
            np.inf,
        )
        pct_within_target = (samples <= 90).mean(axis=1) * 100
        is_green = (mean <= 90) | (pct_within_target >= 70)
        is_red = (mean > 120) & (pct_within_target < 50)
        expected = is_green.mean(), (~is_green & ~is_red).mean(), is_red.mean()
        assert estimate[3:] == pytest.approx(expected, abs=0.11)
        assert sum(estimate[3:]) == pytest.approx(1)


def test_tier_confidence_is_deterministic_and_certain_for_constant_durations(
    spark, land
):
    varied_rows = [checkout("Varied", 1 + n / 20) for n in range(40)]
    input_dir = land(
        checkouts=[checkout("Steady", 2), checkout("Untimed", None)] * 33 + varied_rows
    )
    by_staff = collect_by_staff(queries.speed_tier_confidence(spark, input_dir))
    assert (by_staff["Steady"].p_yellow, by_staff["Untimed"].p_red) == (1, 1)
    assert 0.2 < by_staff["Varied"].p_red < 0.8
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_by_staff(queries.speed_tier_confidence(spark, input_dir))
            == by_staff
        )


def grid_search_prior(counts):
    rate = sum(signups for _, signups in counts) / sum(txns for txns, _ in counts)

    def log_likelihood(k):
        return math.fsum(
            math.fsum(math.log((k * rate + j) / (k + txns)) for j in range(signups))
            - k * rate * math.log1p(txns / k)
            for txns, signups in counts
        )

    low, high = 1, 100_000
    for _ in range(8):
        grid = np.geomspace(low, high, 25)
        best_idx = int(np.argmax([log_likelihood(k) for k in grid]))
        low = grid[max(best_idx - 1, 0)]
        high = grid[min(best_idx + 1, 24)]
    return grid[best_idx], rate


def test_smoothed_signup_rates_match_grid_search(spark, data_dir):
    rows = queries.smoothed_signup_rates(spark, data_dir).collect()
    counts_sql = f"SELECT staff, txns, acquisitions FROM ({OVERALL_SCORECARD_SQL})"
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(data_dir, counts_sql))
    prior_txns, pooled_rate = grid_search_prior([row[1:3] for row in rows])
    for row in rows:
        expected_rate = (
            100
            * (row.acquisitions + prior_txns * pooled_rate)
            / (row.txns + prior_txns)
        )
        assert row[3:] == pytest.approx((prior_txns, expected_rate), rel=1e-5)


@pytest.mark.parametrize(
    "counts",
    [
        [(100, 5), (200, 10)],
        [(1, 900), (500, 0), (400, 0)],
        [(9000, 400), (9000, 470), (3, 0), (20, 3)],
        [(5000, 1), (5000, 0), (9000, 9), (1, 0)],
    ],
)
def test_prior_maximises_likelihood(spark, counts):
    smoothed_df = smooth_rates(
        spark.createDataFrame(counts, "txns long, acquisitions long")
    )
    assert smoothed_df.first().prior_txns == pytest.approx(
        grid_search_prior(counts)[0], rel=1e-5
    )


def test_smoothing_without_signups(spark, land, empty_dir):
    smoothed_df = queries.smoothed_signup_rates(
        spark, land(checkouts=[checkout("Ada")])
    )
    assert collect_sorted_tuples(smoothed_df) == [("Ada", 1, 0, 100_000.0, 0.0)]
    assert queries.smoothed_signup_rates(spark, empty_dir).isEmpty()


def assert_good_segments(rows):
    if not rows:
        return
    features = np.array([(row.pct_within_target, row.per_100) for row in rows])
    scaled = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0), features.std(axis=0), 1
    )
    labels = np.array([row.segment for row in rows]) - 1
    assert set(labels) == set(range(min(4, len(np.unique(features, axis=0)))))
    centroids = np.array(
        [scaled[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    assert (np.diff(centroids[:, 0]) > -1e-9).all()
    distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (assigned_distances**2).mean() <= 1.2


def test_staff_segments_cluster_rated_staff(spark, folder):
    rows = queries.staff_segments(spark, folder).collect()
    columns = "staff, pct_within_target, per_100"
    rated_staff_sql = (
        f"SELECT {columns} FROM ({OVERALL_SCORECARD_SQL}) WHERE txns >= 30"
    )
    assert_same_rows([row[:3] for row in rows], fetch_sql_rows(folder, rated_staff_sql))
    assert_good_segments(rows)


@pytest.mark.parametrize(
    "points",
    [
        [(70.1, 0.1)] * 7,
        [(10.0, 1.0), (10.0, 1.0), (90.0, 1.0)],
        [(50.0, n / 1000) for n in range(6)] + [(50.0, 900.0)],
        [(n % 100.0, n % 7.0) for n in range(600)] + [(50.0, 300.0), (40.0, 9000.0)],
    ],
    ids=["one point", "two points", "tight cluster", "outliers"],
)
def test_edge_case_segments_do_not_depend_on_partitioning(spark, points):
    rows = [(str(i), *point) for i, point in enumerate(points)]
    staff_df = spark.createDataFrame(
        rows, "staff string, pct_within_target double, per_100 double"
    )
    segments = segment_staff(staff_df).collect()
    assert len(segments) == len(points)
    assert_good_segments(segments)
    assert_same_rows(segment_staff(staff_df.repartition(3)).collect(), segments)


def test_signup_propensity_scores_every_held_out_checkout(spark, folder):
    rows = queries.signup_propensity(spark, folder).collect()
    holdout_sql = f"""
        SELECT store_id, receipt_id, staff, completed_at, EXISTS (
          SELECT 1 FROM ({CLEAN_FEE_LINES_SQL}) fee
          WHERE is_programme AND fee.store_id = sale.store_id AND fee.receipt_id = sale.receipt_id)
        FROM ({COUNTED_CHECKOUTS_SQL}) sale
        WHERE receipt_id IS NOT NULL AND completed_at >= '{LATE}'"""
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(folder, holdout_sql))
    assert all(0 <= row.probability <= 1 for row in rows)


def test_signup_propensity_is_accurate_on_held_out_checkouts(spark, data_dir):
    scored_pdf = queries.signup_propensity(spark, data_dir).toPandas()
    num_positives = scored_pdf.signed_up.sum()
    num_negatives = (~scored_pdf.signed_up).sum()
    mean_positive_rank = scored_pdf.probability.rank()[scored_pdf.signed_up].mean()
    roc_auc = (mean_positive_rank - (num_positives + 1) / 2) / num_negatives
    assert roc_auc >= 0.62
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.signed_up.mean(), rel=0.25
    )


def test_expected_time_scores_every_held_out_checkout(spark, folder):
    rows = queries.expected_checkout_time(spark, folder).collect()
    columns = "store_id, receipt_id, staff, completed_at, seconds"
    holdout_sql = (
        f"SELECT {columns} {PLAUSIBLE_CHECKOUTS_SQL} AND completed_at >= '{LATE}'"
    )
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(folder, holdout_sql))
    assert all(row.expected_seconds > 0 for row in rows)


def test_expected_time_beats_median_baseline_on_held_out_checkouts(spark, data_dir):
    scored_pdf = queries.expected_checkout_time(spark, data_dir).toPandas()
    train_median_sql = (
        f"SELECT median(seconds) {PLAUSIBLE_CHECKOUTS_SQL} AND completed_at < '{LATE}'"
    )
    ((median,),) = fetch_sql_rows(data_dir, train_median_sql)
    mae = (scored_pdf.seconds - scored_pdf.expected_seconds).abs().mean()
    assert mae <= 0.97 * (scored_pdf.seconds - median).abs().mean()


@pytest.mark.parametrize("history", [0, 20])
def test_predictions_have_no_target_leakage(spark, land, history):
    def predict(minutes, signups):
        train_rows = [checkout("Ada", 1, EARLY, receipt_id="0")] * history
        holdout_rows = [
            checkout(name, minutes, LATE, receipt_id=name) for name in ("Ada", "Unseen")
        ]
        input_dir = land(
            checkouts=train_rows + holdout_rows,
            fee_lines=[make_fee_row(n, n, LATE) for n in signups],
        )
        return (
            collect_sorted_tuples(
                queries.expected_checkout_time(spark, input_dir),
                "staff",
                "expected_seconds",
            ),
            collect_sorted_tuples(
                queries.signup_propensity(spark, input_dir), "staff", "probability"
            ),
        )

    durations, probabilities = predict(1, [])
    assert (durations, probabilities) == predict(9, ["Ada", "Unseen"])
    assert len(durations) == len(probabilities) == 2 and all(
        value > 0 for _, value in durations + probabilities
    )


def test_forecast_covers_every_hour_of_every_known_store(spark, folder):
    store_hours_sql = f"SELECT store_id, date_trunc('hour', completed_at) FROM ({CLEAN_CHECKOUTS_SQL})"
    counts = Counter(fetch_sql_rows(folder, store_hours_sql))
    stores = {store for store, hour in counts if hour and hour < datetime(2024, 3, 25)}
    forecast_hours = [
        datetime(2024, 3, 25 + day, hour) for day in range(7) for hour in range(24)
    ]
    rows = queries.hourly_demand_forecast(spark, folder).collect()
    expected = [
        (store, hour, counts[store, hour])
        for store in stores
        for hour in forecast_hours
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row.forecast_txns >= 0 for row in rows)


def test_forecast_beats_mean_baseline_on_held_out_week(spark, data_dir):
    baseline_sql = f"""
        SELECT store_id, count(*) / 672 FROM ({CLEAN_CHECKOUTS_SQL})
        WHERE completed_at >= '2024-02-26' AND completed_at < '2024-03-25' GROUP BY store_id"""
    pdf = queries.hourly_demand_forecast(spark, data_dir).toPandas()
    baseline_error = pdf.actual_txns - pdf.store_id.map(
        dict(fetch_sql_rows(data_dir, baseline_sql))
    ).fillna(0)
    assert ((pdf.actual_txns - pdf.forecast_txns) ** 2).sum() <= 0.75 * (
        baseline_error**2
    ).sum()


def test_forecast_has_no_leakage_from_held_out_week(spark, land):
    def run_forecast(holdout_txns):
        rows = [checkout(at="2024-03-18 09:10:00")] * 4
        rows += [checkout(at="2024-03-25 00:00:00")] * holdout_txns
        forecast_df = queries.hourly_demand_forecast(spark, land(checkouts=rows))
        return collect_sorted_tuples(
            forecast_df.where("forecast_txns > 0").drop("actual_txns")
        )

    assert run_forecast(0) == run_forecast(50) == [(1, datetime(2024, 3, 25, 9), 4.0)]


def test_forecast_uses_history_of_any_age(spark, land):
    def make_daily_checkouts(store, year, month, per_day):
        days = [datetime(year, month, day, 10) for day in range(1, 25)]
        return [checkout(at=day, store_id=store) for day in days] * per_day

    input_dir = land(
        checkouts=make_daily_checkouts(1, 2024, 3, 3)
        + make_daily_checkouts(2, 2022, 8, 20)
    )
    forecast_df = queries.hourly_demand_forecast(spark, input_dir)
    totals = dict(forecast_df.groupBy("store_id").sum("forecast_txns").collect())
    assert totals == pytest.approx({1: 21, 2: 140}, rel=0.2)
