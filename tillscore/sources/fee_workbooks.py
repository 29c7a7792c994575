"""Parse fee exports: XLSX workbooks with one sheet of fee and donation lines.

Python tasks only extract five cells per row; Spark handles type conversion. Workbooks are not
splittable, but the format caps a sheet at about a million rows, which bounds skew in a large job.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor, when

from tillscore.functions.cells import to_number
from tillscore.functions.clock import HOUR, interval
from tillscore.operators.cleaning import parse_fee_lines
from tillscore.sources.uploads import (
    MISSING_COLUMN,
    MISSING_SHEET,
    NAME_MISMATCH,
    UNREADABLE,
    RejectedFile,
    parse_on_executors,
)
from tillscore.sources.xlsx import Cell, Workbook

# File, sheet and column names used by the point-of-sale system's fee export.
FILE_NAME_PATTERN = "Fee_*Transactions*.xlsx"
SHEET = "Report"
HEADERS = {
    "receipt_id": "ReceiptID",
    "fee_donation_name": "FeeDonationName",
    "transaction_date": "TransactionDate",
    "cash_value": "CashValue",
    "staff": "Budtender",
}
REQUIRED_COLUMNS = ("transaction_date", "cash_value", "staff")

_CELL_SCHEMA = ", ".join(f"{column} string" for column in HEADERS) + ", date_system int"

# Day offsets from 1899-12-30 to the 1904 epoch, the start of year 1 and the end of year 9999.
_EPOCH_1904_OFFSET = 1462
_MIN_DAY_SERIAL = -693_593
_MAX_DAY_SERIAL = 2_958_465


def parse_fee_uploads(
    uploads: DataFrame, name_pattern: str = FILE_NAME_PATTERN
) -> DataFrame:
    """Parse uploaded workbooks into typed fee lines, keeping their sheet row numbers."""
    cells_df = parse_on_executors(
        uploads, partial(_read_fee_cells, name_pattern), _CELL_SCHEMA
    )
    serial_time = _day_serial_to_timestamp(
        to_number(col("transaction_date")), col("date_system")
    )
    return (
        parse_fee_lines(cells_df.withColumn("serial_time", serial_time))
        .withColumn("fee_at", coalesce("serial_time", "fee_at"))
        .drop("serial_time", "date_system")
    )


def _day_serial_to_timestamp(serial: Column, date_system: Column) -> Column:
    """Convert an Excel serial date to a timestamp (nearest second); null without a date system."""
    # The 1900 date system includes the nonexistent 29 February 1900 as day 60.
    before_leap_day = ((serial > 0) & (serial < 60)).cast("int")
    offset_days = when(date_system == 1904, _EPOCH_1904_OFFSET).when(
        date_system == 1900, before_leap_day
    )
    day_seconds = 24 * HOUR
    seconds = (
        floor(serial * day_seconds + 0.5).cast("double") + offset_days * day_seconds
    )
    valid_seconds = when(
        seconds.between(
            _MIN_DAY_SERIAL * day_seconds, (_MAX_DAY_SERIAL + 1) * day_seconds - 1
        ),
        seconds,
    )
    return expr("TIMESTAMP_NTZ '1899-12-30 00:00:00'") + valid_seconds.cast(
        "long"
    ) * interval(1)


def _read_fee_cells(name_pattern: str, path: str, body: bytes) -> list[tuple]:
    """Read the fee sheet eagerly, so that a corrupt file is rejected without partial output."""
    if not fnmatchcase(path.rpartition("/")[2], name_pattern):
        raise RejectedFile(NAME_MISMATCH, f"the name is not like {name_pattern}")
    try:
        workbook = Workbook(body)
        sheet = (
            _prune_columns(workbook.rows(SHEET)) if workbook.has_sheet(SHEET) else None
        )
    except MemoryError:
        raise
    except Exception as error:
        raise RejectedFile(UNREADABLE, repr(error)) from error
    if sheet is None:
        raise RejectedFile(MISSING_SHEET, f"no sheet is named {SHEET}")

    header_indexes = {
        header: index
        for index, header in sorted(sheet.pop(1, {}).items(), reverse=True)
    }
    if missing := [
        HEADERS[name]
        for name in REQUIRED_COLUMNS
        if HEADERS[name] not in header_indexes
    ]:
        raise RejectedFile(MISSING_COLUMN, f"row 1 lacks {', '.join(missing)}")

    date_system = 1904 if workbook.counts_from_1904 else 1900
    rows = []
    for row_no, cells in sheet.items():
        values = {
            name: cells.get(header_indexes.get(header))
            for name, header in HEADERS.items()
        }
        is_serial = isinstance(values["transaction_date"], (int, float))
        rows.append(
            (
                row_no,
                *map(_cell_to_string, values.values()),
                date_system if is_serial else None,
            )
        )
    return rows


def _prune_columns(
    rows: Iterable[tuple[int, dict[int, Cell]]],
) -> dict[int, dict[int, Cell]]:
    """Index rows by row number, dropping unused columns once the header row has been read."""
    sheet, used_indexes = {}, None
    for row_no, cells in rows:
        if row_no == 1:
            used_indexes = [
                index for index, header in cells.items() if header in HEADERS.values()
            ]
        sheet[row_no] = (
            cells if used_indexes is None else {i: cells.get(i) for i in used_indexes}
        )
    return sheet


def _cell_to_string(value: Cell) -> str | None:
    """Convert a cell to a string, normalising floats so that receipt 123.0 matches "123"."""
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    return None if value is None else str(value)
