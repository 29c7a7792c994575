"""Tests for fee workbook ingestion. The corrupt files here are synthetic test data."""

from datetime import datetime
from itertools import batched

from tests.support import (
    assert_same_rows,
    make_fee_row,
    read_table,
    collect_sorted_tuples,
    make_upload_row,
)
from tests.workbooks import FEE_HEADERS, RawCell, workbook
from tillscore.sources import queries
from tillscore.sources.inputs import load_fee_lines

VALUE_COLUMNS = ["receipt_id", "fee_name", "fee_at", "cash_value", "staff"]
SAMPLE_FEE_LINE = ["7", "Bag Fee", "2024-03-05 15:04:07", "0.1", "Ada Lane"]


def read(spark, land, *bodies):
    files = [make_upload_row(file_id, body) for file_id, body in enumerate(bodies)]
    return queries.ingest_fee_workbooks(spark, land(fee_workbooks=files))


def test_landed_fee_lines_round_trip_through_workbooks(spark, land, small_dir):
    columns = [
        "receipt_id",
        "fee_donation_name",
        "transaction_date",
        "cash_value",
        "staff",
    ]
    rows = [[*map(row.get, columns), "x"] for row in read_table(small_dir, "fee_lines")]
    workbooks = (
        workbook([[*FEE_HEADERS, "Location"], *batch]) for batch in batched(rows, 300)
    )
    expected = collect_sorted_tuples(
        queries.clean_fee_lines(spark, small_dir), *VALUE_COLUMNS
    )
    assert_same_rows(
        collect_sorted_tuples(read(spark, land, *workbooks), *VALUE_COLUMNS), expected
    )


def test_parses_all_cell_types(spark, land):
    rich_text_xml = (
        "<is><r><t>Ada </t></r><r><t>Lane</t></r><rPh><t>reading aid</t></rPh></is>"
    )
    body = workbook(
        [
            [
                "Budtender",
                "Location",
                "CashValue",
                "TransactionDate",
                "ReceiptID",
                "Budtender",
            ],
            [
                RawCell("inlineStr", rich_text_xml),
                None,
                RawCell("n", "<f>1+1</f><v>2</v>"),
                45356.5,
                123.0,
            ],
            None,
            [RawCell("n", ""), ""],
            [
                RawCell("e", "<v>#REF!</v>"),
                None,
                "$5",
                "45356.5",
                RawCell("n", "<v>1.23E+2</v>"),
            ],
            [None, "only this cell", None, None, None, "ignored"],
            [
                RawCell("str", "<f>A2</f><v>Bo</v>"),
                None,
                -1e-7,
                1e30,
                12345678901234567891,
            ],
        ]
    )
    assert collect_sorted_tuples(read(spark, land, body), "row_no", *VALUE_COLUMNS) == [
        (2, "123", None, datetime(2024, 3, 5, 12), 2.0, "Ada Lane"),
        (5, "123", None, None, None, "nan"),
        (6, None, None, None, None, "nan"),
        (7, "12345678901234567891", None, None, -1e-7, "Bo"),
    ]


def test_parses_1900_and_1904_serial_dates_to_nearest_second(spark, land):
    def make_workbook(serial, date1904):
        return workbook([FEE_HEADERS, [None, None, serial]], date1904=date1904)

    almost_midnight = 1 - 0.4 / 86400
    workbooks = [
        make_workbook(45356 + almost_midnight, False),
        make_workbook(43894.25, True),
        make_workbook(1, False),
    ]
    assert collect_sorted_tuples(
        read(spark, land, *workbooks), "file_id", "fee_at"
    ) == [
        (0, datetime(2024, 3, 6)),
        (1, datetime(2024, 3, 5, 6)),
        (2, datetime(1900, 1, 1)),
    ]


def test_invalid_workbook_is_fully_rejected_with_first_failure_reason(spark, land):
    valid_workbook = workbook([FEE_HEADERS, SAMPLE_FEE_LINE])
    files = [
        make_upload_row(1, valid_workbook),
        make_upload_row(2, workbook([FEE_HEADERS[2:]])),
        make_upload_row(3, b"junk", "Fee_Transactions.xlsx/fee_Transactions.xlsx"),
        make_upload_row(4, b""),
        make_upload_row(5, valid_workbook[:-30]),
        make_upload_row(6, workbook([FEE_HEADERS, SAMPLE_FEE_LINE], sheet="report")),
        make_upload_row(
            7, workbook([FEE_HEADERS[:2], SAMPLE_FEE_LINE], damage=lambda xml: xml[:-5])
        ),
        make_upload_row(
            8, workbook([FEE_HEADERS, SAMPLE_FEE_LINE, [RawCell("s", "<v>99</v>")]])
        ),
        make_upload_row(
            9, workbook([[*FEE_HEADERS[:4], "Budtender "], SAMPLE_FEE_LINE])
        ),
        make_upload_row(10, workbook([None, FEE_HEADERS, SAMPLE_FEE_LINE])),
        make_upload_row(
            11,
            workbook(
                [FEE_HEADERS, SAMPLE_FEE_LINE],
                damage=lambda xml: xml.replace('"2"', '"0"'),
            ),
        ),
    ]
    input_dir = land(fee_workbooks=files)
    assert collect_sorted_tuples(
        queries.ingest_fee_workbooks(spark, input_dir), "file_id"
    ) == [(1,)]
    assert dict(
        collect_sorted_tuples(
            queries.rejected_files(spark, input_dir), "file_id", "reason"
        )
    ) == {
        3: "name_mismatch",
        **dict.fromkeys([4, 5, 7, 8, 11], "unreadable"),
        6: "missing_sheet",
        **dict.fromkeys([9, 10], "missing_column"),
    }


def test_union_of_landed_rows_and_latest_workbooks_keeps_duplicates(spark, land):
    path = "Fee_Transactions.xlsx"
    files = [
        make_upload_row(
            num_rows, workbook([FEE_HEADERS, *[SAMPLE_FEE_LINE] * num_rows]), path
        )
        for num_rows in (1, 2)
    ]
    input_dir = land(fee_workbooks=files, fee_lines=[make_fee_row(receipt="8")])
    assert (
        collect_sorted_tuples(queries.current_fee_lines(spark, input_dir), "receipt_id")
        == [("7",)] * 2
    )
    assert collect_sorted_tuples(
        queries.all_fee_lines(spark, input_dir), "receipt_id"
    ) == [("7",), ("7",), ("8",)]


def test_loads_workbooks_from_directory_or_glob(spark, tmp_path):
    for name in ("Fee_Donation Transactions 1.xlsx", "other.xlsx"):
        (tmp_path / name).write_bytes(workbook([FEE_HEADERS, SAMPLE_FEE_LINE]))
    (tmp_path / "Fee_Donation Transactions 2.xlsx").touch()

    default_pattern_result = load_fee_lines(spark, str(tmp_path))
    assert default_pattern_result.rows.count() == 1
    assert collect_sorted_tuples(default_pattern_result.rejects, "reason") == [
        ("name_mismatch",),
        ("unreadable",),
    ]
    assert load_fee_lines(spark, f"{tmp_path}/*.xlsx").rows.count() == 2

    empty_df = load_fee_lines(spark, f"{tmp_path}/none*.xlsx").rows
    assert empty_df.isEmpty() and empty_df.schema == default_pattern_result.rows.schema
