"""Check transaction CSV uploads and files against a character-by-character reference parser."""

import csv
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import substring_index

from tests.brute_force import parse_checkout_csv
from tests.support import (
    assert_same_rows,
    configured,
    read_table,
    collect_sorted_tuples,
    make_upload_row,
)
from tillscore.sources import large_csv, queries
from tillscore.sources.checkout_csv import read_checkout_export, read_checkout_files
from tillscore.sources.uploads import RejectedFile
from tillscore.storage.workspace import materialise

VALUE_COLUMNS = [
    "staff",
    "minutes",
    "completed_at",
    "order_type",
    "order_source",
    "order_method",
]
TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "64",
    "spark.sql.files.openCostInBytes": "0",
}


def generate_corrupted_csv_files(count, length):
    """Generate synthetic, deliberately malformed CSV contents for fuzz testing."""
    rng = random.Random(length)
    prefixes = ["", "﻿", "\n\r\n", "﻿\n"]
    headers = [
        "TransactionBy,OrderType,OrderSource\n",
        'OrderMethod," TransactionBy\n",OrderMethod\r\n',
        '"Order\nType",TransactionBy\n',
        "Cashier,OrderType\n",
    ]
    tokens = [
        "a",
        "é",
        " ",
        ",",
        ",",
        '"',
        ',"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "\rb",
        "\\",
        "NA",
    ]
    bodies = [
        rng.choice(prefixes)
        + rng.choice(headers)
        + "".join(rng.choices(tokens, k=length))
        for _ in range(count)
    ]
    return [
        *bodies,
        "",
        "﻿",
        "\r\n\n",
        "TransactionBy",
        "TransactionBy\nTransactionBy\n \n",
    ]


def expected_rows(files):
    return [
        (file["file_id"], row_no, *row)
        for file in files
        for row_no, row in enumerate(parse_checkout_csv(file["file_body"])[1], 1)
    ]


def test_uploads_match_brute_force(spark, data_dir):
    expected = expected_rows(read_table(data_dir, "checkout_files"))
    assert_same_rows(queries.ingest_checkout_files(spark, data_dir).collect(), expected)


def test_malformed_uploads_match_brute_force(spark, land):
    files = [
        make_upload_row(file_id, body)
        for file_id, body in enumerate(generate_corrupted_csv_files(600, 25))
    ]
    input_dir = land(checkout_files=files)
    assert_same_rows(
        queries.ingest_checkout_files(spark, input_dir).collect(), expected_rows(files)
    )
    reasons = [
        (file["file_id"], parse_checkout_csv(file["file_body"])[0]) for file in files
    ]
    rejects = collect_sorted_tuples(
        queries.rejected_files(spark, input_dir), "file_id", "reason"
    )
    assert_same_rows(rejects, [pair for pair in reasons if pair[1]])


@pytest.mark.parametrize(
    "count, length, splits", [(150, 20, {}), (12, 150, TINY_SPLITS_CONF)]
)
def test_malformed_files_match_brute_force(spark, tmp_path, count, length, splits):
    bodies = {
        f"a+b {n}%.csv": body
        for n, body in enumerate(generate_corrupted_csv_files(count, length))
    }
    for file_name, body in bodies.items():
        (tmp_path / file_name).write_bytes(body.encode())
    file_name = substring_index("file_path", "/", -1)
    with configured(spark, splits):
        result = read_checkout_files(spark, str(tmp_path))
        rows = collect_sorted_tuples(result.rows, file_name, *VALUE_COLUMNS)
        rejects = collect_sorted_tuples(result.rejects, file_name, "reason")
    expected = {name: parse_checkout_csv(body) for name, body in bodies.items()}
    assert_same_rows(
        rejects, [(name, reason) for name, (reason, _) in expected.items() if reason]
    )
    assert_same_rows(
        rows, [(name, *row) for name, (_, rows) in expected.items() for row in rows]
    )


def test_single_file_round_trips_across_many_partitions(spark, tmp_path):
    names = [
        'Bo "B", Jr.',
        " padded ",
        "back\\slash",
        "Зоя",
        "tall" + "\r\nline" * 900,
    ] * 20
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([[" TransactionBy "], *([name] for name in names)])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 50
        checkouts_df = read_checkout_export(spark, str(tmp_path / "export.csv"))
        assert sorted(row.staff for row in checkouts_df.collect()) == sorted(names)


def test_only_splits_with_multiline_records_are_materialised(
    spark, tmp_path, monkeypatch
):
    names = [f'Ada "{i}"' for i in range(6000)]
    names[2000], names[3000], names[4000] = (
        "two\nlines",
        "TransactionBy",
        "gap" + "\n" * 900 + ".",
    )
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["TransactionBy"], *([name] for name in names)])
    materialised = []

    def spy_materialise(df, label):
        materialised.append((label, materialise(df, label)))
        return materialised[-1][1]

    monkeypatch.setattr(large_csv, "materialise", spy_materialise)
    # Some splits contain only blank lines from the long multiline field.
    splits_conf = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with configured(spark, splits_conf):
        checkouts_df = read_checkout_export(spark, str(tmp_path / "export.csv"))
        assert sorted(row.staff for row in checkouts_df.collect()) == sorted(names)
    assert (
        900 < sum(df.count() for label, df in materialised if label == "lines") < 1100
    )


def test_rejects_export_missing_staff_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("Cashier,TransactionTime\nAda,1\n")
    with pytest.raises(RejectedFile, match="missing_column"):
        read_checkout_export(spark, str(tmp_path))


def test_long_fields_and_wide_records_are_not_truncated(spark, land):
    name = 'a"\n,' * 100_000
    body = 'TransactionBy\n"' + name.replace('"', '""') + '"' + ',"x"' * 50_000
    checkouts_df = queries.ingest_checkout_files(
        spark, land(checkout_files=[make_upload_row(1, body)])
    )
    assert collect_sorted_tuples(checkouts_df, "staff") == [(name,)]


def test_each_file_uses_one_timestamp_column_and_reports_its_schema(spark, land):
    body = (
        "CompletedAt, TransactionBy ,Transaction Completed,ReceiptID,TransactionTime,OrderType\n"
        "2024-01-01 01:00:00,Ada,2024-02-02 02:00:00\n"
        "2024-01-01 01:00:00,Bo,\n"
    )
    input_dir = land(
        checkout_files=[make_upload_row(1, body), make_upload_row(2, "Cashier\n")]
    )
    timestamps = collect_sorted_tuples(
        queries.ingest_checkout_files(spark, input_dir), "staff", "completed_at"
    )
    assert timestamps == [("Ada", datetime(2024, 2, 2, 2)), ("Bo", None)]
    assert collect_sorted_tuples(queries.csv_time_columns(spark, input_dir)) == [
        (1, "Transaction Completed")
    ]
    missing_columns = collect_sorted_tuples(
        queries.csv_absent_columns(spark, input_dir)
    )
    assert missing_columns == [(1, "order_method"), (1, "order_source")]
    headers = collect_sorted_tuples(queries.csv_headers(spark, input_dir))
    assert len(headers) == 6 and (" TransactionBy ", "TransactionBy", 1) in headers


def test_latest_upload_supersedes_earlier_uploads_even_if_rejected(spark, land):
    files = [
        make_upload_row(1, "TransactionBy\nNewer", "a.csv", day=2),
        make_upload_row(2, "TransactionBy\nOlder", "a.csv", day=1),
        make_upload_row(3, "TransactionBy\nReplaced", "b.csv"),
        make_upload_row(4, "", "b.csv"),
    ]
    current_df = queries.current_checkouts(spark, land(checkout_files=files))
    assert collect_sorted_tuples(current_df, "file_path", "staff") == [
        ("a.csv", "Newer")
    ]
