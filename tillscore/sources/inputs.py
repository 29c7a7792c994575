"""Load the three inputs of a report run from raw files or from an upload table.

A path ending in `.parquet` is an upload table, from which only the latest upload of each file is
used. Any other path is a file, a directory or a glob.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tillscore.sources.checkout_csv import parse_checkout_uploads, read_checkout_files
from tillscore.sources.exclusion_lists import parse_exclusion_uploads
from tillscore.sources.fee_workbooks import FILE_NAME_PATTERN, parse_fee_uploads
from tillscore.sources.landed import SCHEMAS
from tillscore.sources.uploads import (
    IngestResult,
    ingest_latest_uploads,
    data_rows,
    mark_replaced,
    read_files,
    filter_rejects,
    repartition_if_needed,
)
from tillscore.storage.workspace import materialise

REJECTED_FILES = "rejected_files"

PARSERS = {
    "checkout_files": parse_checkout_uploads,
    "fee_workbooks": parse_fee_uploads,
    "exclusion_files": parse_exclusion_uploads,
}

# Aggregates typed rows by the given grouping keys plus any keys of its own.
Aggregator = Callable[[DataFrame, list[str]], DataFrame]


def load_checkouts(spark: SparkSession, path: str) -> IngestResult:
    """Load typed checkouts. This input is required, so a path that matches nothing is an error."""
    if not _is_upload_table(path):
        return read_checkout_files(spark, path)
    parsed_df = _parse_latest_checkouts(spark, path)
    return IngestResult(data_rows(parsed_df), filter_rejects(parsed_df))


def summarise_checkouts(
    spark: SparkSession, path: str, summarise: Aggregator
) -> IngestResult:
    """Load and aggregate checkouts in one pass, materialising only the aggregate.

    `summarise` must also count all-null rows, because these represent rejected files.
    """
    if not _is_upload_table(path):
        result = read_checkout_files(spark, path)
        return IngestResult(
            materialise(summarise(result.rows, []), "totals"), result.rejects
        )
    parsed_df = _parse_latest_checkouts(spark, path)
    is_reject = col("reason").isNotNull()
    reject = when(is_reject, struct(*filter_rejects(parsed_df).columns))
    tagged_df = parsed_df.filter(is_reject | (col("row_no") > 0)).withColumn(
        "reject", reject
    )
    summary_df = materialise(summarise(tagged_df, ["reject"]), "totals")
    return IngestResult(
        summary_df.filter("reject IS NULL").drop("reject"),
        summary_df.filter("reject IS NOT NULL").select("reject.*").distinct(),
    )


def load_fee_lines(spark: SparkSession, path: str | None) -> IngestResult:
    """Load typed fee lines, or an empty table if there is no readable workbook.

    A path or glob ending in `.xlsx` bypasses the file name check. In a directory or an upload
    table, only files matching `FILE_NAME_PATTERN` are read.
    """
    name_pattern = "*" if path and path.endswith(".xlsx") else FILE_NAME_PATTERN
    parse = partial(parse_fee_uploads, name_pattern=name_pattern)
    return ingest_latest_uploads(_read_uploads(spark, path, "fee_workbooks"), parse)


def load_former_staff(spark: SparkSession, path: str | None) -> IngestResult:
    """Load the `staff_name` entries of all exclusion lists, or an empty table if there are none."""
    return ingest_latest_uploads(
        _read_uploads(spark, path, "exclusion_files"), parse_exclusion_uploads
    )


def union_rejects(rejects: Mapping[str, DataFrame]) -> DataFrame:
    """Union the rejected files of several sources, tagging each row with its `source_table`."""
    tagged_dfs = (
        df.select(lit(name).alias("source_table"), "*") for name, df in rejects.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def _parse_latest_checkouts(spark: SparkSession, path: str) -> DataFrame:
    uploads = _read_uploads(spark, path, "checkout_files")
    return parse_checkout_uploads(
        mark_replaced(repartition_if_needed(uploads), uploads)
    )


def _is_upload_table(path: str | None) -> bool:
    return bool(path) and path.rstrip("/").endswith(".parquet")


def _read_uploads(spark: SparkSession, path: str | None, table: str) -> DataFrame:
    if _is_upload_table(path):
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    return read_files(spark, path)
