"""Parse transaction exports: CSV files whose headers vary by store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
)

from tillscore.functions.csv_text import (
    ends_inside_quotes,
    split_cells,
    split_records,
    unquote,
)
from tillscore.functions.names import strip_white_space
from tillscore.operators.cleaning import parse_checkouts
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.tuning import with_columns_no_pushdown
from tillscore.sources.large_csv import scan_csv_files
from tillscore.sources.uploads import (
    MISSING_COLUMN,
    UNREADABLE,
    UPLOAD_COLUMNS,
    IngestResult,
    RejectedFile,
    filter_rejects,
)

STAFF_HEADER = "TransactionBy"

# Accepted header aliases for each column. The first alias present in the file is used.
HEADERS = {
    "receipt_id": ("ReceiptID",),
    "transaction_by": (STAFF_HEADER,),
    "transaction_time": ("TransactionTime",),
    "transaction_completed": (
        "TransactionCompleted",
        "Transaction Completed",
        "Transaction_Completed",
        "CompletedAt",
    ),
    "order_type": ("OrderType",),
    "order_source": ("OrderSource",),
    "order_method": ("OrderMethod",),
}


def parse_checkout_uploads(uploads: DataFrame) -> DataFrame:
    """Parse uploads into typed checkouts using each file's own header, without a shuffle.

    Each upload is a single column value, so Spark caps it at 2 GB, which bounds skew in a large
    job. Larger exports remain files, which `read_checkout_files` splits across tasks. Uploads
    flagged `is_replaced` produce only a status row.
    """
    should_parse = col("reason").isNull()
    if "is_replaced" in uploads.columns:
        should_parse &= ~col("is_replaced")
    accepted_records = when(should_parse, col("records")).otherwise(array(lit(None)))
    records_df = detect_upload_layouts(uploads).select(
        *UPLOAD_COLUMNS,
        "reason",
        "detail",
        "places",
        posexplode_outer(accepted_records).alias("row_no", "record"),
    )
    return _parse_records(records_df)


def detect_upload_layouts(uploads: DataFrame) -> DataFrame:
    """Add each upload's `records`, headers, column indexes (`places`) and validation status."""
    records_df = uploads.withColumn(
        "records", split_records(col("file_body").cast("string"))
    )
    return _with_layout(
        records_df.withColumns(
            {
                "header": get("records", 0),
                "is_cut_off": ends_inside_quotes(try_element_at("records", lit(-1))),
            }
        )
    )


def read_checkout_files(spark: SparkSession, path: str) -> IngestResult:
    """Read typed checkouts from CSV files of any size at a file path, directory or glob."""
    scan = scan_csv_files(spark, path, header_mark=STAFF_HEADER)
    layouts_df = _with_layout(scan.files)
    valid_files_df = layouts_df.filter(col("reason").isNull()).select(
        "uri", "file_path", "places"
    )
    records_df = skew_safe_join(scan.records, valid_files_df, ["uri"], "inner").drop(
        "uri"
    )
    return IngestResult(_parse_records(records_df), filter_rejects(layouts_df))


def read_checkout_export(spark: SparkSession, path: str) -> DataFrame:
    """Read typed checkouts from a single- or multi-file export. Raise if any file is rejected."""
    export = read_checkout_files(spark, path)
    reject = export.rejects.first()
    if reject:
        raise RejectedFile(reject.reason, f"{reject.file_path}: {reject.detail}")
    return export.rows


def _with_layout(files_df: DataFrame) -> DataFrame:
    """Derive column indexes and any rejection reason from `header` and `is_cut_off`."""
    indexes = struct(
        *(_header_index(aliases).alias(column) for column, aliases in HEADERS.items())
    )
    rejection = (
        when(
            col("is_cut_off"),
            _rejection_struct(UNREADABLE, "the file ends inside a quoted cell"),
        )
        .when(
            col("header").isNull(),
            _rejection_struct(UNREADABLE, "the file has no records"),
        )
        .when(
            col("places.transaction_by").isNull(),
            _rejection_struct(MISSING_COLUMN, f"no header is {STAFF_HEADER}"),
        )
    )
    indexed_df = (
        files_df.withColumn(
            "written_headers", transform(split_cells(col("header")), unquote)
        )
        .withColumn("headers", transform("written_headers", strip_white_space))
        .withColumn("places", indexes)
    )
    layout = {
        "places": col("places"),
        "reason": rejection["reason"],
        "detail": rejection["detail"],
    }
    return with_columns_no_pushdown(indexed_df, layout)


def _header_index(aliases: tuple[str, ...]) -> Column:
    positions = (
        nullif(array_position("headers", header), lit(0)) for header in aliases
    )
    return coalesce(*positions).cast("int")


def _rejection_struct(reason: str, detail: str) -> Column:
    return struct(lit(reason).alias("reason"), lit(detail).alias("detail"))


def _parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each `record` into typed columns. Absent columns and cells become missing values."""
    cell_exprs = {
        column: try_element_at("cells", col("places")[column]) for column in HEADERS
    }
    cells_df = (
        records_df.withColumn("cells", split_cells(col("record")))
        .withColumns(cell_exprs)
        .drop("record", "cells", "places")
    )
    return parse_checkouts(
        with_columns_no_pushdown(
            cells_df, {name: unquote(col(name)) for name in HEADERS}
        )
    )
