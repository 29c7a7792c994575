"""Read landing directories as streams and process all available micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscore.operators.cleaning import parse_checkouts, parse_fee_lines
from tillscore.sources.landed import SCHEMAS
from tillscore.storage import files


def read_table_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files from a landing directory, creating it if needed."""
    files.create_folder(spark, landing_dir)
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(landing_dir)
    )


def read_checkout_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed checkouts from a landing directory."""
    return parse_checkouts(
        read_table_stream(spark, landing_dir, "checkouts", files_per_batch)
    )


def read_fee_line_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed fee lines from a landing directory."""
    return parse_fee_lines(
        read_table_stream(spark, landing_dir, "fee_lines", files_per_batch)
    )


def process_available_batches(
    stream: DataFrame,
    job_dir: str,
    apply_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call `apply_batch` with each available micro-batch and its batch ID, then stop.

    After a failure, the last batch is replayed with the same ID.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(lambda batch_df, batch_id: apply_batch(batch_df, str(batch_id)))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
