"""Test data builders and assertion helpers. All personal names in the tests are fictional."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillscore.session import get_or_create_session
from tillscore.sources.landed import SCHEMAS

DEFAULT_ARRIVED_AT = datetime(2024, 3, 6, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def start_spark(checkpoint_dir):
    spark = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            # This time zone has a DST transition on 2024-03-10, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkout(staff="Ada Lane", minutes="1", at="2024-03-05 10:00:00", **cells):
    return {
        "receipt_id": None,
        "store_id": 1,
        "transaction_by": staff,
        "transaction_time": None if minutes is None else str(minutes),
        "transaction_completed": at and str(at),
        "order_type": "In-Store",
        "order_source": "Walk In",
        "order_method": "Register",
        "arrived_at": DEFAULT_ARRIVED_AT,
        **cells,
    }


def make_fee_row(staff="Ada Lane", receipt="1", at="2024-03-05 10:00:00", **cells):
    return {
        "receipt_id": receipt and str(receipt),
        "store_id": 1,
        "fee_donation_name": "Frequent Flyer Fee",
        "transaction_date": at and str(at),
        "cash_value": "5",
        "staff": staff,
        "source_file": "week 1",
        "arrived_at": DEFAULT_ARRIVED_AT,
        **cells,
    }


def make_donation_row(*args, **cells):
    return make_fee_row(*args, fee_donation_name="Round-Up Donation", **cells)


def leaver(name, arrived_at=DEFAULT_ARRIVED_AT):
    return {"staff_name": name, "arrived_at": arrived_at}


def make_upload_row(file_id, body, path=None, day=1):
    return {
        "file_id": file_id,
        "store_id": 1,
        "file_path": path or f"store/Fee_{file_id} Transactions.xlsx",
        "arrived_at": datetime(2024, 3, day),
        "file_body": body,
    }


def write_table(path, table_name, rows):
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, **tables):
    """Write every landing table as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            f"{folder}/{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def read_table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_sorted_uploads(folder, table_name):
    return sorted(
        read_table(folder, table_name),
        key=lambda file: (file["arrived_at"], file["file_id"]),
    )


def run_sql(folder, sql):
    """Run a DuckDB query over the Parquet tables in `folder` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_tuples(df, *columns):
    """Collect rows as deterministically sorted tuples, selecting only `columns` if given."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_by_staff(df):
    return {row.staff: row for row in df.collect()}


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df, folder, sql):
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (actual, expected))
    )


def _get_column_types(table):
    return [(field.name, field.type) for field in table.schema]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _sort_rows(rows):
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
