"""Tests for the report job and its published outputs."""

from datetime import date
from html.parser import HTMLParser
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    checkout,
    configured,
    make_fee_row,
    leaver,
    collect_sorted_tuples,
    make_upload_row,
    read_sorted_uploads,
)
from tillscore.cli import main
from tillscore.insights.queries import peak_sheet_with_progress
from tillscore.plans import pages, publishing, queries
from tillscore.plans.report_job import run_report
from tillscore.plans.scorecards import build_scorecards, build_weekly_scorecards
from tillscore.settings import ReportSettings
from tillscore.sources import queries as sources
from tillscore.sources.landed import LandedTables
from tillscore.sources.xlsx import Workbook
from tillscore.storage.publication import Publication

EDGE_CASE_NAMES = [' Bo "B", <b>&amp; ', "Two\r\nLines\t%s", "Зоя's \\"]


class Page(HTMLParser):
    """HTML parser that extracts the unescaped cell text and the style of each table row."""

    def __init__(self, source):
        super().__init__()
        self.rows = []
        self.styles = []
        self._in_cell = False
        self.feed(source)

    def handle_starttag(self, tag, attrs):
        self._in_cell = tag in ("td", "th")
        if tag == "tr":
            self.rows.append([])
            self.styles.append(dict(attrs).get("style"))
        elif self._in_cell:
            self.rows[-1].append("")

    def handle_endtag(self, tag):
        self._in_cell = False

    def handle_data(self, data):
        if self._in_cell:
            self.rows[-1][-1] += data


def unpack_uploads(data_dir, table, target_dir):
    for upload in read_sorted_uploads(data_dir, table):
        body = upload["file_body"]
        path = target_dir / table / upload["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode() if isinstance(body, str) else body)
    return str(target_dir / table)


def test_scorecards_from_uploads_match_scorecards_from_parsed_rows(
    spark, land, data_dir
):
    checkouts = [
        checkout(
            staff,
            minutes,
            at,
            order_type=order_type,
            order_source=source,
            order_method=method,
        )
        for _, staff, minutes, at, order_type, source, method in sources.current_checkouts(
            spark, data_dir
        ).collect()
    ]
    fee_lines = [
        make_fee_row(
            line.staff, line.receipt_id, line.fee_at, fee_donation_name=line.fee_name
        )
        for line in sources.current_fee_lines(spark, data_dir).collect()
    ]
    exclusions = sources.current_exclusions(spark, data_dir).collect()
    former_staff = [leaver(f".{row.name_key}.") for row in exclusions]
    input_dir = land(
        checkouts=checkouts, fee_lines=fee_lines, former_staff=former_staff
    )

    expected = (
        build_scorecards(*LandedTables(spark, input_dir).exports)
        .all_reports()
        .collect()
    )
    assert {row.report for row in expected} == {"overall", "peak"}
    assert_same_rows(queries.report_run_from_files(spark, data_dir).collect(), expected)


def test_report_from_raw_files_matches_report_from_uploads(spark, data_dir, tmp_path):
    tables = ("checkout_files", "fee_workbooks", "exclusion_files")
    input_dirs = [unpack_uploads(data_dir, table, tmp_path) for table in tables]
    publication = run_report(spark, *input_dirs, str(tmp_path / "new" / "out"))
    expected = queries.report_run_from_files(spark, data_dir).collect()
    assert_same_rows(publishing.read_scorecards(publication).collect(), expected)
    assert set(publication.names) == {
        *("overall", "peak", "thresholds", "rejected_files"),
        *("one_sheet_overall", "one_sheet_peak"),
    }
    assert not publication.read("rejected_files").isEmpty()
    sheet = publication.read("one_sheet_peak").orderBy("sheet_row").collect()
    page = Page((tmp_path / "new/out/pages/peak-1.html").read_text("utf-8"))
    assert [cells[0] for cells in page.rows[1:]] == [row.staff for row in sheet[:100]]


def test_report_job_does_not_materialise_checkout_rows(spark, land):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_dir = land(
        checkout_files=[
            make_upload_row(n, "TransactionBy" + "\nAda" * 500, "a") for n in (1, 2)
        ]
    )
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert collect_sorted_tuples(
        queries.report_run_from_files(spark, input_dir), "txns"
    ) == [(500,)]
    assert sources.current_checkouts(spark, input_dir).count() == 500
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 20


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_cli_runs_without_fee_or_exclusion_files(spark, tmp_path, file_format):
    csv_lines = (
        '"' + name.replace('"', '""') + '",2024-03-05 09:00:00\n'
        for name in EDGE_CASE_NAMES
    )
    (tmp_path / "sales.csv").write_bytes(
        f"TransactionBy,CompletedAt\n{''.join(csv_lines)}".encode()
    )
    main(
        [
            *(
                "report",
                "--transactions",
                f"{tmp_path}/sales.csv",
                "--out",
                f"{tmp_path}/out",
            ),
            *(
                "--fees",
                f"{tmp_path}/Fee_*.xlsx",
                "--exclusions",
                f"{tmp_path}/none.json",
            ),
            *("--peak-hours", "9, 10", "--format", file_format),
        ]
    )
    peak_df = Publication(spark, f"{tmp_path}/out").read("peak")
    expected = [(name, "", 0, "High") for name in EDGE_CASE_NAMES]
    assert_same_rows(
        collect_sorted_tuples(peak_df, "staff", "avg_mmss", "acquisitions", "acq_tier"),
        expected,
    )


def test_cli_rejects_invalid_peak_hours():
    with pytest.raises(SystemExit):
        main(
            [
                "report",
                "--transactions",
                "a.csv",
                "--out",
                "out",
                "--peak-hours",
                "15,24",
            ]
        )


def test_republishing_overwrites_all_datasets_even_when_peak_is_empty(
    spark, land, tmp_path
):
    peak_dir = land(checkouts=[checkout("Earlier", at="2024-03-05 16:00:00")])
    off_peak_dir = land(checkouts=[checkout("Later")])
    assert queries.publish_reports(spark, peak_dir, str(tmp_path)).count() == 3
    for _ in range(2):
        published_df = queries.publish_reports(spark, off_peak_dir, str(tmp_path))
        assert collect_sorted_tuples(published_df, "dataset", "staff") == [
            ("overall", "Later"),
            ("thresholds", ""),
        ]


def test_newly_excluded_staff_are_removed_from_current_datasets(spark, land, tmp_path):
    rows = [checkout(name, at="2024-03-05 16:00:00") for name in ("Ada", "Gone")]
    input_dir = land(checkouts=rows, former_staff=[leaver("gone")])
    changes_df = queries.refresh_on_exclusion_change(spark, input_dir, str(tmp_path))
    assert collect_sorted_tuples(changes_df, "staff", "outcome") == [
        ("Ada", "unchanged"),
        ("Gone", "removed"),
    ]
    current_df = publishing.read_scorecards(Publication(spark, str(tmp_path)))
    assert collect_sorted_tuples(current_df, "report", "staff") == [
        ("overall", "Ada"),
        ("peak", "Ada"),
    ]


def test_sheet_row_order_is_preserved_across_part_files(spark, data_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_count = queries.one_sheet_overall(spark, data_dir, str(tmp_path)).count()
    part_files = sorted(tmp_path.glob("*/one_sheet/*.parquet"))
    assert len(part_files) > 1
    row_numbers = [
        row.sheet_row
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert row_numbers == list(range(1, row_count + 1))


def test_store_reports_are_partitioned_by_store(spark, land, tmp_path):
    rows = [
        checkout("Ada", store_id=1),
        checkout("Bo", store_id=2, order_type="Pickup"),
    ]
    queries.store_reports(spark, land(checkouts=rows), str(tmp_path))
    partition_dir = (
        f"{Publication(spark, str(tmp_path)).folder}/store_reports/store_id=2"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(partition_dir), "report", "staff"
    ) == [("overall", "Bo")]


def test_store_pages_match_sheet_and_preserve_special_characters(spark, land, tmp_path):
    input_dir = land(
        checkouts=[checkout(name) for name in EDGE_CASE_NAMES]
        + [checkout("Ada", 3)] * 30,
        fee_lines=[make_fee_row(EDGE_CASE_NAMES[2]), make_fee_row("Ada")],
    )
    (row,) = queries.store_sheet_pages(spark, input_dir, str(tmp_path)).collect()
    assert row[:5] == (1, "overall", 4, EDGE_CASE_NAMES[2], "Ada")

    page = Page(row.page)
    sheet = queries.one_sheet_overall(spark, input_dir).collect()
    assert [len(cells) for cells in page.rows] == [10] * 5
    assert [cells[:9] for cells in page.rows[1:]] == [
        list(map(str, sheet_row[1:10])) for sheet_row in sheet
    ]
    assert page.styles[1:] == [f"background:{sheet_row.colour}" for sheet_row in sheet]
    assert (tmp_path / "store_pages/store-1-overall-1.html").read_text(
        "utf-8"
    ) == row.page


def test_paginated_reports_contain_all_sheet_rows(spark, data_dir, tmp_path):
    published = sorted(
        queries.publish_report_pages(spark, data_dir, str(tmp_path)).collect()
    )
    sheets = {
        "overall": sorted(queries.one_sheet_overall(spark, data_dir).collect()),
        "peak": sorted(peak_sheet_with_progress(spark, data_dir).collect()),
    }
    assert [row[:2] for row in published] == [
        (name, n) for name in sheets for n in (1, 2)
    ]
    for row in published:
        page, sheet_rows = (
            Page(row.page),
            sheets[row.report][(row.page_no - 1) * 100 :][:100],
        )
        assert row[2:5] == (len(sheet_rows), sheet_rows[0].staff, sheet_rows[-1].staff)
        expected = [
            [*map(str, sheet_row[1:10]), *sheet_row[12:]] for sheet_row in sheet_rows
        ]
        assert [cells[:-1] for cells in page.rows[1:]] == expected
        assert len(page.rows[0]) == len(page.rows[1])
        assert (tmp_path / row.page_path).read_text("utf-8") == row.page
        assert (
            row.page.count("href") == 1
            and f'"{row.report}-{3 - row.page_no}.html"' in row.page
        )
        assert ("15, 16, 17, 18, 19" in row.page) == (row.report == "peak")


def test_republishing_clears_stale_pages_and_keeps_unrelated_files(
    spark, land, tmp_path
):
    def publish_pages(rows):
        settings = ReportSettings(peak_hours=(7, 8), min_txns=12, rows_per_page=2)
        return queries.publish_report_pages(
            spark, land(checkouts=rows), str(tmp_path), settings
        )

    initial_rows = [
        checkout(f"Earlier {n}", at="2024-03-05 08:00:00") for n in range(3)
    ]
    initial_pages = publish_pages(initial_rows).collect()
    assert len(initial_pages) == 4 and all(
        "at least 12 checkouts" in row.page for row in initial_pages
    )
    assert sum("7, 8." in row.page for row in initial_pages) == 2
    (tmp_path / "pages/notes.html").write_text("mine")

    assert collect_sorted_tuples(publish_pages([checkout("Later")]), "page_path") == [
        ("pages/overall-1.html",)
    ]
    assert not any(
        "Earlier" in (tmp_path / row.page_path).read_text("utf-8")
        for row in initial_pages
    )
    assert (tmp_path / "pages/notes.html").read_text() == "mine"


def test_large_store_report_is_paginated(spark, land):
    rows = [checkout(f"Name {n}") for n in range(5)] + [checkout(store_id=2)]
    reports_df = queries.store_reports(spark, land(checkouts=rows))
    pages_df = pages.render_store_pages(reports_df, ReportSettings(rows_per_page=3))
    assert [row[:5] for row in collect_sorted_tuples(pages_df)] == [
        (1, "overall", 1, 3, "Name 0"),
        (1, "overall", 2, 2, "Name 3"),
        (2, "overall", 1, 1, "Ada Lane"),
    ]


def test_workbooks_match_store_reports_and_are_overwritten_on_republish(
    spark, land, tmp_path
):
    def read_sheet(body, sheet_name):
        return [
            [cells.get(n, "") for n in range(1, 10)]
            for _, cells in Workbook(body).rows(sheet_name)
        ]

    rows = [checkout(name, None) for name in (*EDGE_CASE_NAMES, "=1+1", "123")]
    rows += [checkout("Ada", 1.25, "2024-03-05 16:00:00", store_id=2)] * 30
    input_dir = land(checkouts=rows, fee_lines=[make_fee_row("Ada", store_id=2)])
    reports = sorted(queries.store_reports(spark, input_dir).collect())
    workbooks = sorted(
        queries.store_report_workbooks(spark, input_dir, str(tmp_path)).collect()
    )
    assert [book[:5] for book in workbooks] == [
        (1, 5, 0, 0, 0),
        (2, 1, 1, 3.333, 3.333),
    ]
    for book in workbooks:
        assert read_sheet(book.workbook, "Thresholds")[1][:2] == [book.p25, book.p75]
        for report, sheet_name in {"overall": "Overall", "peak": "Peak_3to7pm"}.items():
            expected = [
                list(row[2:11]) for row in reports if row[:2] == (book.store_id, report)
            ]
            assert Workbook(book.workbook).has_sheet(sheet_name) == bool(expected)
            assert not expected or read_sheet(book.workbook, sheet_name)[1:] == expected

    single_store_dir = land(checkouts=rows[:1])
    assert (
        queries.store_report_workbooks(spark, single_store_dir, str(tmp_path)).count()
        == 1
    )
    assert (
        len(read_sheet((tmp_path / "workbooks/store-2.xlsx").read_bytes(), "Overall"))
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.publish_report_pages,
        queries.paged_store_sheets,
        queries.store_report_workbooks,
    ],
)
def test_empty_input_produces_no_pages_or_workbooks(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_weekly_write_overwrites_only_selected_partitions(spark, land, tmp_path):
    def write_scorecards(name, days, weeks=None):
        input_dir = land(
            checkouts=[checkout(name, at=f"2024-03-{day} 10:00:00") for day in days]
        )
        scorecards = build_weekly_scorecards(*LandedTables(spark, input_dir).exports)
        return publishing.write_weekly_scorecards(scorecards, str(tmp_path), weeks)

    week_starts = [date(2024, 3, day) for day in (11, 18, 25)]
    write_scorecards("Old", [11, 18, 25])
    history = write_scorecards("New", [11, 18], weeks=week_starts[1:])
    assert collect_sorted_tuples(history.read(), "week_start", "staff") == list(
        zip(week_starts, ["Old", "New"])
    )
    assert len(history.read(week_starts[:1]).inputFiles()) == 1
