"""Tests for incremental tables with replayed and out-of-order batches."""

from datetime import date, datetime

import pytest

from tests.awkward import generate_edge_case_tables
from tests.brute_force import parse_checkout_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    checkout,
    make_fee_row,
    leaver,
    collect_sorted_tuples,
    make_upload_row,
    read_sorted_uploads,
)
from tillscore.incremental import queries
from tillscore.incremental.daily_totals import DailyTotals
from tillscore.incremental.fee_ledger import FeeLedger
from tillscore.incremental.queries_sql import (
    DAILY_TOTALS_SQL,
    FEE_LEDGER_SQL,
    SPEED_TIER_HISTORY_SQL,
)
from tillscore.incremental.tier_history import TierHistory
from tillscore.incremental.upload_store import UploadStore, describe_checkout_files
from tillscore.operators.speed import speed_report
from tillscore.sources.landed import LandedTables, split_by_arrival_date


def make_reversed_batches_with_replay(df):
    batches = list(split_by_arrival_date(df, 3).items())[::-1]
    return [*batches, batches[1]]


def test_split_by_arrival_date_preserves_row_count(spark, awkward_dir):
    df = LandedTables(spark, awkward_dir).raw("checkouts")
    batch_sizes = [
        batch_df.count() for batch_df in split_by_arrival_date(df, 4).values()
    ]
    assert len(batch_sizes) == 4 and all(batch_sizes) and sum(batch_sizes) == df.count()


def test_daily_totals_handle_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    for batch_id, batch_df in make_reversed_batches_with_replay(
        LandedTables(spark, awkward_dir).checkouts
    ):
        DailyTotals(spark, str(tmp_path)).add(batch_df, batch_id)
    assert_matches_sql(
        DailyTotals(spark, str(tmp_path)).read(), awkward_dir, DAILY_TOTALS_SQL
    )


def test_daily_totals_build_speed_report_for_date_range(spark, land, tmp_path):
    rows = [
        checkout("Ada", at="2024-03-05 10:00:00"),
        checkout("Bo", at="2024-03-06 10:00:00", order_type="Pickup"),
    ]
    totals = DailyTotals(spark, str(tmp_path))
    totals.add(LandedTables(spark, land(checkouts=rows)).checkouts, "all")
    for start_day, expected_staff in ((5, "Ada"), (6, "Bo")):
        report_df = totals.speed_report(
            date(2024, 3, start_day), date(2024, 3, 6), None
        )
        assert collect_sorted_tuples(report_df, "staff", "txns") == [
            (expected_staff, 1)
        ]


@pytest.mark.parametrize("merge_every", [1, 8])
def test_fee_ledger_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path, merge_every
):
    fee_lines_df = LandedTables(spark, awkward_dir).fee_lines
    ledger = FeeLedger(spark, str(tmp_path), merge_every)
    for batch_id, batch_df in make_reversed_batches_with_replay(fee_lines_df):
        ledger.upsert(batch_df, batch_id)
    assert_matches_sql(ledger.read(), awkward_dir, FEE_LEDGER_SQL)
    assert (
        ledger.lines_without_receipt().count()
        == fee_lines_df.filter("receipt_id IS NULL").count()
    )


@pytest.mark.parametrize(
    "backfill, sql",
    [
        (queries.daily_totals_merge, DAILY_TOTALS_SQL),
        (queries.fee_ledger_upsert, FEE_LEDGER_SQL),
        (queries.speed_tier_history, SPEED_TIER_HISTORY_SQL),
    ],
    ids=["daily totals", "ledger", "tier history"],
)
def test_backfill_resumes_when_new_data_arrives(spark, land, tmp_path, backfill, sql):
    tables = generate_edge_case_tables()
    initial_tables = {
        table: [
            row for row in tables[table] if row["arrived_at"] < datetime(2024, 3, 9)
        ]
        for table in ("checkouts", "fee_lines")
    }
    backfill(spark, land(**{**tables, **initial_tables}), str(tmp_path))
    full_input_dir = land(**tables)
    for _ in range(2):
        assert_matches_sql(
            backfill(spark, full_input_dir, str(tmp_path)), full_input_dir, sql
        )


@pytest.mark.parametrize(
    "backfill",
    [
        queries.daily_totals_merge,
        queries.fee_ledger_upsert,
        queries.speed_tier_history,
        queries.upsert_checkout_uploads,
    ],
)
def test_backfill_includes_late_arriving_rows(spark, land, tmp_path, backfill):
    tables = {"checkouts": [], "fee_lines": [], "checkout_files": []}
    # Cover arrivals later on the same date, with an identical timestamp, and with a backdated one.
    for i, (day, hour) in enumerate([(6, 6), (6, 18), (6, 18), (4, 6)]):
        arrival = {"arrived_at": datetime(2024, 3, day, hour)}
        tables["checkouts"].append(checkout(**arrival))
        tables["fee_lines"] += [
            make_fee_row(receipt=i + 1, **arrival),
            make_fee_row(receipt=None, **arrival),
        ]
        tables["checkout_files"].append(
            make_upload_row(i, "TransactionBy\nAda") | arrival
        )
        input_dir = land(**tables)
        incremental_rows = collect_sorted_tuples(
            backfill(spark, input_dir, str(tmp_path))
        )
        assert not i or incremental_rows == collect_sorted_tuples(
            backfill(spark, input_dir)
        )
    if backfill is queries.fee_ledger_upsert:
        assert FeeLedger(spark, str(tmp_path)).lines_without_receipt().count() == 4

    paths_before_rerun = set(tmp_path.rglob("*"))
    assert (
        collect_sorted_tuples(backfill(spark, input_dir, str(tmp_path)))
        == incremental_rows
    )
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_late_rows_revert_same_day_tier_change(spark, land, tmp_path):
    def run_tier_history(rows, former_staff=()):
        input_dir = land(checkouts=rows, former_staff=former_staff)
        history_df = queries.speed_tier_history(spark, input_dir, str(tmp_path))
        return collect_sorted_tuples(history_df, "speed_tier", "valid_to")

    rows = [checkout(minutes=1, arrived_at=datetime(2024, 3, 6, 6))] * 30
    rows += [checkout(minutes=9, arrived_at=datetime(2024, 3, 7, 6))] * 40
    assert run_tier_history(rows) == [("Green", date(2024, 3, 7)), ("Red", None)]
    rows += [checkout(minutes=1, arrived_at=datetime(2024, 3, 7, 18))] * 100
    assert run_tier_history(rows) == [("Green", None)]
    assert run_tier_history(rows, [leaver("ada lane")]) == []


def test_period_reports_match_reports_from_filtered_checkouts(spark, folder):
    tables = LandedTables(spark, folder)
    report_rows = queries.period_speed_from_daily_totals(spark, folder).collect()
    for period, (start_date, end_date) in queries.PERIODS.items():
        predicates = [f"completed_at::DATE >= '{start_date}'"] * bool(start_date)
        predicates += [f"completed_at::DATE <= '{end_date}'"] * bool(end_date)
        checkouts_df = tables.checkouts.filter(" AND ".join(predicates) or "true")
        expected = sorted(speed_report(checkouts_df, tables.former_staff).collect())
        actual = sorted(row[1:] for row in report_rows if row.period == period)
        assert [row[:2] + row[3:] for row in actual] == [
            row[:2] + row[3:] for row in expected
        ]
        # The stored seconds are rounded to four decimals.
        expected_means = pytest.approx(
            [row[2] or 0 for row in expected], rel=1e-9, abs=1e-4
        )
        assert [row[2] or 0 for row in actual] == expected_means


def test_tier_history_rejects_out_of_order_dates(spark, land, tmp_path):
    def make_batch(day):
        rows = [checkout("Ada", arrived_at=datetime(2024, 3, day))]
        return LandedTables(spark, land(checkouts=rows)).checkouts

    history = TierHistory(spark, str(tmp_path))
    for _ in range(2):
        history.add(make_batch(7), "first")
    with pytest.raises(Exception, match="already covers"):
        history.add(make_batch(6), "second")
    assert collect_sorted_tuples(history.read()) == [
        ("Ada", date(2024, 3, 7), None, "Gray", 1)
    ]


def test_upserted_uploads_match_brute_force(spark, folder):
    files = read_sorted_uploads(folder, "checkout_files")
    expected = []
    for path, latest_file in {file["file_path"]: file for file in files}.items():
        rows = parse_checkout_csv(latest_file["file_body"])[1]
        upload_count = sum(file["file_path"] == path for file in files)
        max_completed_at = max((row[2] for row in rows if row[2]), default=None)
        staff = {row[0] for row in rows}
        expected.append(
            (
                path,
                latest_file["file_id"],
                upload_count,
                len(rows),
                len(staff),
                max_completed_at,
            )
        )
    assert_same_rows(queries.upsert_checkout_uploads(spark, folder).collect(), expected)


def test_upload_store_handles_out_of_order_batches_and_compaction(
    spark, land, tmp_path
):
    files = [
        make_upload_row(1, "TransactionBy\nOld", "a.csv", day=1),
        make_upload_row(2, "TransactionBy\nAda\nAda", "a.csv", day=2),
        make_upload_row(3, "TransactionBy\nBo", "b.csv", day=1),
        make_upload_row(4, "Cashier\nBo", "b.csv", day=2),
        make_upload_row(5, "TransactionBy\nCy", "c.csv", day=3),
    ]
    store = UploadStore(spark, str(tmp_path), "checkout_files")
    uploads_df = LandedTables(spark, land(checkout_files=files)).raw("checkout_files")
    for _, batch_df in make_reversed_batches_with_replay(uploads_df):
        store.upsert(batch_df)
    expected = [
        ("a.csv", 2, 2, 2, 1, None),
        ("b.csv", 4, 2, 0, 0, None),
        ("c.csv", 5, 1, 1, 1, None),
    ]
    assert collect_sorted_tuples(describe_checkout_files(store)) == expected
    assert collect_sorted_tuples(store.rejects(), "file_id", "reason") == [
        (4, "missing_column")
    ]
    store.compact()
    assert collect_sorted_tuples(describe_checkout_files(store)) == expected
