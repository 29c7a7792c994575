"""Schemas and readers for the Parquet landing tables that hold store exports."""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillscore.functions.clock import to_calendar_date
from tillscore.operators.cleaning import parse_checkouts, parse_fee_lines
from tillscore.sources.uploads import UPLOAD_SCHEMA, repartition_if_needed

SCHEMAS = {
    "checkouts": (
        "receipt_id string, store_id bigint, transaction_by string, transaction_time string, "
        "transaction_completed string, order_type string, order_source string, "
        "order_method string, arrived_at timestamp_ntz"
    ),
    "fee_lines": (
        "receipt_id string, store_id bigint, fee_donation_name string, transaction_date string, "
        "cash_value string, staff string, source_file string, arrived_at timestamp_ntz"
    ),
    "former_staff": "staff_name string, arrived_at timestamp_ntz",
    "checkout_files": f"{UPLOAD_SCHEMA}, file_body string",
    "fee_workbooks": f"{UPLOAD_SCHEMA}, file_body binary",
    "exclusion_files": f"{UPLOAD_SCHEMA}, file_body string",
}


class LandedTables:
    """Reader for a directory with one `<table>.parquet` per `SCHEMAS` table that a job needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self._data_dir}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Read a table without any cleaning."""
        return self._spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def uploads(self, table: str) -> DataFrame:
        """Read an upload table (one file per row), repartitioned for parsing if needed."""
        return repartition_if_needed(self.raw(table))

    @cached_property
    def checkouts(self) -> DataFrame:
        """The typed checkouts."""
        return parse_checkouts(self.raw("checkouts"))

    @cached_property
    def fee_lines(self) -> DataFrame:
        """The typed fee lines."""
        return parse_fee_lines(self.raw("fee_lines"))

    @cached_property
    def former_staff(self) -> DataFrame:
        """The former staff exclusion list."""
        return self.raw("former_staff")

    @property
    def exports(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Checkouts, fee lines and former staff, in the argument order that jobs expect."""
        return self.checkouts, self.fee_lines, self.former_staff


def split_by_arrival_date(df: DataFrame, max_batches: int) -> dict[str, DataFrame]:
    """Split into at most `max_batches` arrival date ranges, oldest first, keyed by end date."""
    arrival_date = to_calendar_date(col("arrived_at"))
    min_date, max_date = df.agg(F.min(arrival_date), F.max(arrival_date)).first()
    if min_date is None:
        return {}
    num_days = (max_date - min_date).days + 1
    offsets = sorted({num_days * i // max_batches for i in range(max_batches + 1)})
    ranges = [
        (min_date + timedelta(a), min_date + timedelta(b - 1))
        for a, b in pairwise(offsets)
    ]
    return {
        str(end): df.filter(arrival_date.between(start, end)) for start, end in ranges
    }
