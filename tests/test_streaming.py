"""Tests that streaming jobs match their batch results regardless of arrival order or restarts."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import count

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    checkout,
    configured,
    make_fee_row,
    read_table,
    collect_sorted_tuples,
    make_upload_row,
    write_table,
)
from tillscore.plans.publishing import read_scorecards
from tillscore.plans.queries import report_run_from_files
from tillscore.plans.queries_sql import SPEED_BY_STAFF_SQL
from tillscore.plans.report_job import read_sheets
from tillscore.sources.inputs import PARSERS
from tillscore.sources.landed import SCHEMAS, LandedTables
from tillscore.sources.queries import rejected_files
from tillscore.storage.publication import Publication
from tillscore.storage.versions import VersionedFolder
from tillscore.streaming import results_sql
from tillscore.streaming.arrivals import (
    read_checkout_stream,
    read_fee_line_stream,
    read_table_stream,
)
from tillscore.streaming.lateness import update_late_arrivals
from tillscore.streaming.refresh import refresh_reports
from tillscore.streaming.shifts import update_shifts
from tillscore.streaming.signups import update_signup_feed, update_signup_matches
from tillscore.streaming.speed import update_slowdown_alerts, update_speed_report


class StreamingHarness:
    """Writes test rows to landing directories and runs the streaming jobs that read them."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._numbers = count()
        self._job_dir = f"{folder}/job"
        for table in SCHEMAS:
            (folder / table).mkdir()

    def deliver(self, **tables):
        for table, rows in tables.items():
            write_table(
                f"{self._folder}/{table}/{next(self._numbers)}.parquet", table, rows
            )
        return self

    def speed(self, former_staff=None):
        return update_speed_report(self._checkouts(), former_staff, self._job_dir)

    def alerts(self):
        return update_slowdown_alerts(self._checkouts(), self._job_dir)

    def lateness(self):
        return update_late_arrivals(self._checkouts(), self._job_dir)

    def shifts(self):
        return update_shifts(self._checkouts(), self._job_dir)

    def feed(self):
        return update_signup_feed(self._fee_lines(), self._job_dir)

    def matches(self):
        return update_signup_matches(
            self._checkouts(), self._fee_lines(), self._job_dir
        )

    def refresh(self):
        uploads = {
            t: read_table_stream(self._spark, f"{self._folder}/{t}", t) for t in PARSERS
        }
        return refresh_reports(uploads, self._job_dir, f"{self._folder}/out")

    def _checkouts(self):
        return read_checkout_stream(
            self._spark, f"{self._folder}/checkouts", files_per_batch=1
        )

    def _fee_lines(self):
        return read_fee_line_stream(
            self._spark, f"{self._folder}/fee_lines", files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.fixture
def shuffled(spark, monkeypatch, capsys):
    """Record the row count of each shuffle stage in the plan of every DataFrame written."""
    df_class, row_counts = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def measure_and_write(df):
        df.collect()
        df.explain("formatted")
        stage_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        row_counts.extend(map(float, stage_counts))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(measure_and_write))
    return row_counts


@pytest.fixture
def passes(spark, monkeypatch):
    """Track, per directory, how many count, collect and write actions list it as an input."""
    df_class = type(spark.range(0))
    scan_counts = Counter()

    def track_scans(action):
        def wrapper(df):
            files = (uri.rpartition("/job/")[2] for uri in df.inputFiles())
            scan_counts.update({file.rpartition("/")[0] for file in files})
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "count", track_scans(df_class.count))
    monkeypatch.setattr(df_class, "collect", track_scans(df_class.collect))
    monkeypatch.setattr(df_class, "write", property(track_scans(df_class.write.fget)))
    return scan_counts


def inject_crash_after_commit(monkeypatch, job):
    """Fail a job after a table commit but before the batch is checkpointed, forcing a replay."""
    original_commit = VersionedFolder.commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(VersionedFolder, "commit", commit_and_fail)
        job()


@pytest.mark.parametrize(
    "name, sql",
    {
        "speed": SPEED_BY_STAFF_SQL,
        "alerts": results_sql.SLOWDOWN_ALERTS_SQL,
        "lateness": results_sql.LATE_ARRIVALS_SQL,
        "shifts": results_sql.SHIFTS_SQL,
        "feed": results_sql.SIGNUP_FEED_SQL,
        "matches": results_sql.SIGNUP_MATCHES_SQL,
    }.items(),
    ids=lambda value: value if value.isalpha() else "sql",
)
def test_matches_sql_after_out_of_order_batches_and_crash(
    spark, inbox, awkward_dir, monkeypatch, name, sql
):
    job_args = (
        [LandedTables(spark, awkward_dir).former_staff] if name == "speed" else []
    )
    tables = generate_edge_case_tables()
    for rows in tables.values():
        random.Random(0).shuffle(rows)

    def run_job():
        return getattr(inbox, name)(*job_args)

    def deliver_batch(batch_index):
        inbox.deliver(**{table: rows[batch_index::3] for table, rows in tables.items()})

    assert run_job().isEmpty()
    deliver_batch(0)
    run_job()
    deliver_batch(1)
    inject_crash_after_commit(monkeypatch, run_job)
    deliver_batch(2)
    assert not run_job().isEmpty()
    assert_matches_sql(run_job(), awkward_dir, sql)


def test_first_in_store_sale_retroactively_excludes_other_order_types(inbox):
    inbox.deliver(checkouts=[checkout("Ada", order_type="Pickup")])
    assert collect_sorted_tuples(inbox.speed(), "staff") == [("Ada",)]
    assert collect_sorted_tuples(
        inbox.deliver(checkouts=[checkout("Bo")]).speed(), "staff"
    ) == [("Bo",)]


def test_late_rows_retract_alert(inbox):
    slow = checkout(minutes=3, at="2024-03-05 10:00:00")
    fast = checkout(at="2024-03-05 10:30:00")
    assert inbox.deliver(checkouts=[slow] * 10).alerts().count() == 2
    alerts_df = inbox.deliver(checkouts=[fast] * 10).alerts()
    assert collect_sorted_tuples(alerts_df) == [
        (1, datetime(2024, 3, 5, 9, 30), 10, 0, 180.0)
    ]


@pytest.mark.parametrize("late", ["2024-03-10 23:59:59", "2024-03-11 00:00:01"])
def test_late_checkout_merges_shifts_across_week_boundary(inbox, late):
    start = datetime(2024, 3, 10, 22, 30)
    end = datetime(2024, 3, 11, 1, 30)
    assert (
        inbox.deliver(checkouts=[checkout(at=start), checkout(at=end)]).shifts().count()
        == 2
    )
    merged_df = inbox.deliver(checkouts=[checkout(at=late)]).shifts()
    assert collect_sorted_tuples(merged_df, "shift_start", "shift_end", "txns") == [
        (start, end, 3)
    ]


def test_shift_update_scans_partial_shifts_and_affected_partitions_once(inbox, passes):
    inbox.deliver(checkouts=[checkout(at="2024-03-05 10:00:00")]).shifts()
    shifts_df = inbox.deliver(checkouts=[checkout(at="2024-03-05 11:00:00")]).shifts()
    assert [
        scan_count for folder, scan_count in passes.items() if "shift-pieces" in folder
    ] == [1, 1]
    assert passes["shifts/version=1/week_start=2024-03-04"] == 1
    assert collect_sorted_tuples(shifts_df, "txns") == [(2,)]


def test_multi_week_shift_is_extended_after_batches_without_valid_timestamps(inbox):
    start = datetime(2024, 2, 4, 23)
    timestamps = [start + timedelta(hours=2 * step) for step in range(200)]
    inbox.deliver(checkouts=[checkout(None, at=at) for at in timestamps[:-1]])
    inbox.deliver(checkouts=[]).deliver(
        checkouts=[checkout(at=None), checkout(at="soon")]
    )
    assert collect_sorted_tuples(inbox.shifts()) == [
        (1, "nan", start, timestamps[-2], 199, 199)
    ]
    inbox.deliver(checkouts=[checkout(None, None, timestamps[-1])] * 2)
    assert collect_sorted_tuples(inbox.shifts()) == [
        (1, "nan", start, timestamps[-1], 201, 199)
    ]


def test_signup_matches_within_one_hour_across_week_boundary(inbox):
    timestamps = ["2024-03-10 23:29:59", "2024-03-10 23:30:00", "2024-03-11 01:30:00"]
    assert (
        inbox.deliver(fee_lines=[make_fee_row(at=at) for at in timestamps])
        .matches()
        .isEmpty()
    )
    for _ in range(2):
        inbox.deliver(
            checkouts=[checkout(minutes=None, at="2024-03-11 00:30:00", receipt_id="1")]
        )
        assert [
            str(at) for (at,) in collect_sorted_tuples(inbox.matches(), "fee_at")
        ] == timestamps[1:]


def test_checkouts_are_shuffled_once_when_signups_are_not_broadcast(
    spark, inbox, shuffled
):
    checkouts = [checkout(receipt_id=str(i)) for i in range(5000)]
    inbox.deliver(
        checkouts=checkouts, fee_lines=[make_fee_row(receipt=i) for i in range(1, 21)]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert inbox.matches().count() == 20
    assert 5000 <= sum(shuffled) < 5500


def test_small_batch_shuffles_only_its_own_receipts(inbox, shuffled):
    checkouts = [checkout(receipt_id=str(i)) for i in range(1, 2001)]
    fees = [make_fee_row(receipt=i) for i in range(1, 2001)]
    assert (
        inbox.deliver(checkouts=checkouts[1:], fee_lines=fees[:-1]).matches().count()
        == 1998
    )
    shuffled.clear()
    assert (
        inbox.deliver(checkouts=checkouts[:2], fee_lines=fees[-2:]).matches().count()
        == 2000
    )
    assert 0 < sum(shuffled) < 50


def test_large_batch_matches_stored_rows_without_duplicates(inbox):
    before_midnight = "2024-03-05 23:45:00"
    after_midnight = "2024-03-06 00:15:00"
    checkouts = [
        checkout(at=before_midnight, receipt_id=str(i)) for i in range(1, 120_000)
    ]
    fees = [make_fee_row(receipt=i, at=after_midnight) for i in range(1, 5)]
    inbox.deliver(checkouts=[checkouts[0], checkouts[2]], fee_lines=fees[1:3])
    assert collect_sorted_tuples(inbox.matches(), "receipt_id") == [("3",)]
    inbox.deliver(checkouts=checkouts[1:], fee_lines=[fees[0], *fees[2:]])
    assert collect_sorted_tuples(inbox.matches(), "receipt_id") == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]


def test_matching_avoids_scans_for_row_counts_and_partition_listing(inbox, passes):
    days = ["2024-03-04", "2024-03-05", "2024-03-06"]
    checkouts = [checkout(at=f"{day} 10:00:00", receipt_id=day) for day in days]
    inbox.deliver(checkouts=checkouts[:2]).matches()
    assert [passes[f"events/version=1/day={day}"] for day in days[:2]] == [1, 1]
    passes.clear()
    matches_df = inbox.deliver(
        checkouts=checkouts[2:], fee_lines=[make_fee_row(receipt=days[1])]
    ).matches()
    assert collect_sorted_tuples(matches_df, "receipt_id") == [(days[1],)]
    assert passes["events/version=1/day=2024-03-04"] == 0
    # A stored partition in the match range is scanned for sign-ups, then for the batch's receipts.
    assert passes["events/version=1/day=2024-03-05"] == 2


def test_reused_receipt_id_yields_distinct_pairs_across_batches(inbox):
    before_midnight = "2024-03-05 23:45:00"
    after_midnight = "2024-03-06 00:15:00"
    checkouts = [
        checkout(name, None, after_midnight, receipt_id="MANUAL")
        for name in (None, "Bo")
    ]
    fees = [make_fee_row(name, "MANUAL", before_midnight) for name in (None, "Di")]
    assert (
        inbox.deliver(checkouts=checkouts[:1] * 2, fee_lines=fees[:1]).matches().count()
        == 1
    )
    matches_df = inbox.deliver(checkouts=checkouts * 2, fee_lines=fees * 2).matches()
    expected = [("Di", "Bo"), ("Di", "nan"), ("nan", "Bo"), ("nan", "nan")]
    assert collect_sorted_tuples(matches_df, "fee_staff", "checkout_staff") == expected


def test_matching_handles_empty_batches_and_min_max_dates(inbox):
    timestamps = ["0001-01-01 00:10:00", "9999-12-31 23:50:00"]
    assert (
        inbox.deliver(fee_lines=[make_fee_row(at=at) for at in timestamps])
        .matches()
        .isEmpty()
    )
    inbox.deliver(
        checkouts=[], fee_lines=[make_fee_row(receipt=None), make_fee_row(at=None)]
    )
    inbox.deliver(checkouts=[checkout(), checkout(at="soon", receipt_id="1")])
    inbox.deliver(checkouts=[checkout(at=at, receipt_id="1") for at in timestamps])
    assert collect_sorted_tuples(inbox.matches().selectExpr("string(fee_at)")) == [
        (at,) for at in timestamps
    ]


def test_incremental_refresh_matches_full_run(
    spark, inbox, data_dir, monkeypatch, tmp_path
):
    uploads = {table: read_table(data_dir, table)[::-1] for table in PARSERS}
    inbox.deliver(**{table: rows[0::2] for table, rows in uploads.items()}).refresh()
    inbox.deliver(**{table: rows[1::2] for table, rows in uploads.items()})
    inject_crash_after_commit(monkeypatch, inbox.refresh)

    def read_pages(folder):
        return {
            path.name: path.read_bytes()
            for path in (tmp_path / folder / "pages").iterdir()
        }

    expected = report_run_from_files(spark, data_dir, f"{tmp_path}/full").collect()
    full_run = Publication(spark, f"{tmp_path}/full")
    for publication in (inbox.refresh(), inbox.refresh()):
        assert_same_rows(read_scorecards(publication).collect(), expected)
    assert publication.names == full_run.names
    assert collect_sorted_tuples(read_sheets(publication)) == collect_sorted_tuples(
        read_sheets(full_run)
    )
    assert (
        read_pages("full") and read_pages("full").items() <= read_pages("out").items()
    )
    assert collect_sorted_tuples(
        publication.read("rejected_files")
    ) == collect_sorted_tuples(rejected_files(spark, data_dir))


def test_removing_exclusion_restores_staff_member(inbox):
    def refresh_and_collect_staff(**tables):
        return collect_sorted_tuples(
            inbox.deliver(**tables).refresh().read("overall"), "staff"
        )

    checkout_files = [make_upload_row(1, "TransactionBy\nAda\nBo")]
    exclusions = make_upload_row(1, '{"former_staff": ["bo"]}', "list.json", day=1)
    empty_exclusions = make_upload_row(2, '{"former_staff": []}', "list.json", day=2)
    assert refresh_and_collect_staff(
        checkout_files=checkout_files, exclusion_files=[exclusions]
    ) == [("Ada",)]
    assert refresh_and_collect_staff(exclusion_files=[empty_exclusions]) == [
        ("Ada",),
        ("Bo",),
    ]
