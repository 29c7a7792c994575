"""Whole-file ingestion and the output schema shared by all three file readers.

An *uploads* table has the `UPLOAD_COLUMNS` and a `file_body`. A reader converts it to a *parsed*
table with one status row per upload (`row_no` 0), followed by the upload's data rows. A rejected
upload has only its status row, with a `reason` and a `detail`. A single pass therefore yields both
data and rejects, and an upload with no data still records that it replaced an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    regexp_replace,
    replace,
    struct,
    url_decode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillscore.operators.joins import skew_safe_join
from tillscore.storage import files
from tillscore.storage.stored_table import create_empty_df
from tillscore.storage.workspace import materialise

UPLOAD_COLUMNS = ("file_id", "store_id", "file_path", "arrived_at")
UPLOAD_SCHEMA = (
    "file_id bigint, store_id bigint, file_path string, arrived_at timestamp_ntz"
)
STATUS_SCHEMA = f"{UPLOAD_SCHEMA}, reason string, detail string"

# Reason codes for rejected uploads.
NAME_MISMATCH = "name_mismatch"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_COLUMN = "missing_column"


class RejectedFile(ValueError):
    """Raised with a reason and a detail when an entire file must be rejected."""


@dataclass(frozen=True)
class IngestResult:
    """The accepted, typed rows of a source and its rejected files."""

    rows: DataFrame
    rejects: DataFrame


def read_files(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a file, directory or glob as an uploads table, which is empty if nothing matches."""
    if not path or not files.glob_exists(spark, path):
        return create_empty_df(spark, f"{UPLOAD_SCHEMA}, file_body binary")
    scan_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    non_empty_files = scan_df.select(
        *file_identity_columns(col("_metadata.file_path")),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        col("content").alias("file_body"),
    )
    empty_files = list_scanned_files(scan_df).join(
        non_empty_files, "file_path", "left_anti"
    )
    return non_empty_files.unionByName(
        empty_files.withColumn("file_body", lit(b"")), allowMissingColumns=True
    )


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return identity columns for every input file, including empty files the scan skips."""
    return files.scanned_uris(scan_df).select(*file_identity_columns(col("uri")))


def file_identity_columns(uri: Column) -> list[Column]:
    """Build file_id, store_id and file_path for a file read from disk rather than uploaded."""
    normalised_uri = regexp_replace(uri, r"\A(\w+):///", "$1:/")
    path = url_decode(replace(normalised_uri, lit("+"), lit("%2B")))
    return [
        xxhash64(path).alias("file_id"),
        lit(None).cast("long").alias("store_id"),
        path.alias("file_path"),
    ]


def repartition_if_needed(uploads: DataFrame) -> DataFrame:
    """Repartition only if there are too few partitions to parse on all cores."""
    parallelism = uploads.sparkSession.sparkContext.defaultParallelism
    if uploads.rdd.getNumPartitions() >= parallelism:
        return uploads
    return uploads.repartition(parallelism, "file_id")


def parse_on_executors(
    uploads: DataFrame, parse_fn: Callable[[str, bytes], list[tuple]], cell_schema: str
) -> DataFrame:
    """Parse uploads on the executors, for formats that Spark cannot read natively.

    `parse_fn` takes a file path and body. It returns `(row_no, *cells)` tuples or raises
    `RejectedFile`.
    """
    schema = StructType.fromDDL(f"{STATUS_SCHEMA}, row_no bigint, {cell_schema}")
    arrow_schema = to_arrow_schema(schema)
    null_cells = (None,) * len(StructType.fromDDL(cell_schema))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (path, body) in enumerate(
                zip(batch["file_path"], batch["file_body"])
            ):
                try:
                    status, rows = (None, None), parse_fn(path.as_py(), body.as_py())
                except RejectedFile as exc:
                    status, rows = exc.args, []
                parsed_rows = [
                    (*status, 0, *null_cells),
                    *((None, None, *row) for row in rows),
                ]
                metadata = batch.select(UPLOAD_COLUMNS).take([index] * len(parsed_rows))
                yield pa.record_batch(
                    [*metadata.columns, *zip(*parsed_rows)], schema=arrow_schema
                )

    binary_df = uploads.select(
        *UPLOAD_COLUMNS, col("file_body").cast("binary").alias("file_body")
    )
    return binary_df.mapInArrow(parse_batches, schema)


def data_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the data rows of all accepted uploads."""
    return parsed_df.where(col("row_no") > 0).drop("reason", "detail")


def status_rows(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the status row of each upload."""
    return parsed_df.where(col("row_no") == 0).select(
        *UPLOAD_COLUMNS, "reason", "detail", *extra_columns
    )


def filter_rejects(status_df: DataFrame) -> DataFrame:
    """Filter status rows to the rejected uploads."""
    rejected_df = status_df.where(col("reason").isNotNull())
    return rejected_df.select("file_id", "file_path", "reason", "detail")


def mark_replaced(df: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add `is_replaced` by `file_id`: true if a later upload, even a rejected one, has that path.

    Only file metadata is read, and `df` is not shuffled unless many uploads are replaced.
    """
    metadata_df = uploads.select("file_id", "file_path", "arrived_at")
    latest_id = max_by("file_id", struct("arrived_at", "file_id")).alias("file_id")
    replaced_df = metadata_df.join(
        metadata_df.groupBy("file_path").agg(latest_id), "file_id", "left_anti"
    )
    flags_df = materialise(
        replaced_df.select("file_id", lit(True).alias("is_replaced")), "replaced"
    )
    return skew_safe_join(df, flags_df, ["file_id"]).fillna({"is_replaced": False})


def ingest_latest_uploads(
    uploads: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
) -> IngestResult:
    """Return the rows of the latest upload per path and all rejects, parsing each file once."""
    flagged_df = mark_replaced(parse_fn(repartition_if_needed(uploads)), uploads)
    filtered_df = flagged_df.where((col("row_no") == 0) | ~col("is_replaced")).drop(
        "is_replaced"
    )
    parsed_df = materialise(filtered_df, "parsed-files")
    return IngestResult(data_rows(parsed_df), filter_rejects(parsed_df))
