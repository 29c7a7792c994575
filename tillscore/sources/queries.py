"""Typed views of the landed exports. Each query takes a session and the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    inline,
    try_element_at,
)

from tillscore.functions.channels import ORDER_COLUMNS
from tillscore.functions.names import name_key
from tillscore.sources import checkout_csv, inputs
from tillscore.sources.landed import LandedTables
from tillscore.sources.uploads import data_rows, filter_rejects, status_rows
from tillscore.storage.publication import Dataset, publish
from tillscore.storage.workspace import materialise, new_scratch_path

_CHECKOUT_VALUES = ("staff", "minutes", "completed_at", *ORDER_COLUMNS)
_FEE_VALUES = ("receipt_id", "fee_name", "fee_at", "cash_value", "staff")


def clean_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transaction export rows with typed columns. Invalid values become null."""
    return LandedTables(spark, data_dir).checkouts.select(
        "receipt_id",
        "store_id",
        "staff",
        "minutes",
        "seconds",
        "completed_at",
        "hour_of_day",
        *ORDER_COLUMNS,
        "arrived_at",
    )


def clean_fee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fee export rows with typed columns and loyalty sign-ups flagged."""
    return LandedTables(spark, data_dir).fee_lines.select(
        "receipt_id",
        "store_id",
        "fee_name",
        "fee_at",
        "cash_value",
        "staff",
        "is_programme",
        "source_file",
        "arrived_at",
    )


def ingest_checkout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all uploaded transaction CSVs, including superseded uploads."""
    checkouts_df = data_rows(_parse_uploads(spark, data_dir, "checkout_files"))
    record_no = col("row_no").cast("long").alias("record_no")
    return checkouts_df.select("file_id", record_no, *_CHECKOUT_VALUES)


def ingest_fee_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fee lines of all uploaded workbooks, including superseded uploads."""
    fee_lines_df = data_rows(_parse_uploads(spark, data_dir, "fee_workbooks"))
    return fee_lines_df.select("file_id", "row_no", *_FEE_VALUES)


def ingest_exclusion_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the entries of all uploaded former staff lists, each with its `name_key` join key.

    Rejected lists are published, because skipping one would otherwise silently put former staff
    back in the reports.
    """
    parsed = materialise(_parse_uploads(spark, data_dir, "exclusion_files"), "lists")
    _publish_rejects(spark, {"exclusion_files": parsed}, out_dir)
    return data_rows(parsed).select(
        "file_id",
        col("row_no").alias("entry_no"),
        "staff_name",
        name_key(col("staff_name")).alias("name_key"),
    )


def rejected_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the uploads that a report run skips, each with its rejection reason."""
    parsed = {table: _parse_uploads(spark, data_dir, table) for table in inputs.PARSERS}
    return _publish_rejects(spark, parsed, out_dir)


def current_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkouts in the latest upload of each CSV, as read by a report run."""
    path = LandedTables(spark, data_dir).path("checkout_files")
    return inputs.load_checkouts(spark, path).rows.select(
        "file_path", *_CHECKOUT_VALUES
    )


def current_fee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fee lines in the latest upload of each workbook, as read by a report run."""
    path = LandedTables(spark, data_dir).path("fee_workbooks")
    return inputs.load_fee_lines(spark, path).rows.select("file_path", *_FEE_VALUES)


def current_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name key excluded from reports and the number of current lists containing it."""
    path = LandedTables(spark, data_dir).path("exclusion_files")
    return (
        inputs.load_former_staff(spark, path)
        .rows.groupBy(name_key(col("staff_name")).alias("name_key"))
        .agg(count_distinct("file_id").alias("lists"))
    )


def all_fee_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the landed fee lines with those from current workbooks, without deduplicating."""
    landed_df = LandedTables(spark, data_dir).fee_lines.select(
        "source_file", *_FEE_VALUES
    )
    uploaded_df = current_fee_lines(spark, data_dir).withColumnRenamed(
        "file_path", "source_file"
    )
    return landed_df.unionByName(uploaded_df, allowMissingColumns=True)


def csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction CSV header in raw and trimmed form, with its occurrence count."""
    headers = arrays_zip("written_headers", "headers")
    return (
        _accepted_layouts(spark, data_dir)
        .select(inline(headers).alias("written_header", "header"))
        .groupBy("written_header", "header")
        .agg(count("*").alias("uses"))
    )


def csv_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of each CSV's completion time column, or null if it has none."""
    header = try_element_at("headers", col("places.transaction_completed"))
    return _accepted_layouts(spark, data_dir).select(
        "file_id", header.alias("time_header")
    )


def csv_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optional columns absent from each CSV, which are read as missing values."""
    return (
        _accepted_layouts(spark, data_dir)
        .select("file_id", "places.*")
        .unpivot("file_id", list(checkout_csv.HEADERS), "column_name", "place")
        .filter(col("place").isNull())
        .drop("place")
    )


def _parse_uploads(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return inputs.PARSERS[table](LandedTables(spark, data_dir).uploads(table))


def _publish_rejects(
    spark: SparkSession, parsed: dict[str, DataFrame], out_dir: str | None
) -> DataFrame:
    rejects = {table: filter_rejects(status_rows(df)) for table, df in parsed.items()}
    datasets = {inputs.REJECTED_FILES: Dataset(inputs.union_rejects(rejects))}
    publication = publish(
        spark, out_dir or new_scratch_path(spark, "rejects"), datasets
    )
    return publication.read(inputs.REJECTED_FILES)


def _accepted_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = LandedTables(spark, data_dir).uploads("checkout_files")
    return checkout_csv.detect_upload_layouts(uploads).filter(col("reason").isNull())
