"""A ledger of fees per receipt, in which later exports supersede earlier ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tillscore.storage.stored_table import StoredTable

_RECEIPT_KEYS = ("store_id", "receipt_id")
_EXPORT_COLUMNS = ("source_file", "arrived_at")
_ENTRY_COLUMNS = (
    *_RECEIPT_KEYS,
    *_EXPORT_COLUMNS,
    "line_count",
    "cash_total",
    "programme_total",
)
_LINE_COLUMNS = (
    "store_id",
    "fee_name",
    "fee_at",
    "cash_value",
    "staff",
    "is_programme",
    *_EXPORT_COLUMNS,
)
_SCHEMA = (
    "store_id bigint, receipt_id string, source_file string, arrived_at timestamp_ntz, "
    "line_count bigint, cash_total double, programme_total double, fee_name string, "
    "fee_at timestamp_ntz, cash_value double, staff string, is_programme boolean, set_aside boolean"
)


class FeeLedger:
    """A merge-on-read table with one entry per store and receipt, taken from the latest export.

    A batch's receipts are spread across the whole ledger, so copy-on-write would mean a full
    rewrite per batch. Instead, new entries are appended and deduplicated on read, keeping the
    latest. The ledger is compacted every `merge_every` batches.

    Lines without a receipt ID are quarantined in a partition of the same table, so entries and
    quarantined lines commit atomically and a retry after a failure cannot duplicate either.
    """

    def __init__(self, spark: SparkSession, path: str, merge_every: int = 8):
        self._table = StoredTable(spark, path, _SCHEMA, partition_by="set_aside")
        self._merge_every = merge_every

    def upsert(self, fee_lines: DataFrame, batch_label: str) -> None:
        """Upsert the typed fee lines of complete exports. Batches may arrive in any order."""
        has_receipt = col("receipt_id").isNotNull()
        cash_value = col("cash_value")
        entries = (
            fee_lines.filter(has_receipt)
            .groupBy(*_RECEIPT_KEYS, *_EXPORT_COLUMNS)
            .agg(
                count("*").alias("line_count"),
                _rounded_sum(cash_value).alias("cash_total"),
                _rounded_sum(when(col("is_programme"), cash_value)).alias(
                    "programme_total"
                ),
            )
        )
        should_compact = (
            sum(folder.endswith("false") for folder in self._table.folders())
            >= self._merge_every
        )
        if should_compact:
            entries = _get_latest_entries(self._entries().unionByName(entries))
        quarantined_df = fee_lines.filter(~has_receipt).select(*_LINE_COLUMNS)
        output_df = entries.unionByName(quarantined_df, allowMissingColumns=True)
        partitions_to_replace = [False] if should_compact else []
        self._table.replace(
            output_df.withColumn("set_aside", ~has_receipt),
            batch_label,
            partitions_to_replace,
        )

    def batches(self) -> list[str]:
        """Return the labels of the applied batches."""
        return self._table.batches()

    def start_over(self) -> None:
        """Reset the table, clearing all rows and the batch history."""
        self._table.start_over()

    def read(self) -> DataFrame:
        """Return the latest entry for each receipt."""
        return _get_latest_entries(self._entries())

    def lines_without_receipt(self) -> DataFrame:
        """Return the lines quarantined for review because they cannot be matched across exports."""
        return self._table.read([True]).select(*_LINE_COLUMNS)

    def _entries(self) -> DataFrame:
        return self._table.read([False]).select(*_ENTRY_COLUMNS)


def _rounded_sum(amount: Column) -> Column:
    return F.round(coalesce(F.sum(amount), lit(0.0)), 6)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    values = struct(*entries.drop(*_RECEIPT_KEYS).columns)
    latest = max_by(values, struct("arrived_at", "source_file"))
    return (
        entries.groupBy(*_RECEIPT_KEYS)
        .agg(latest.alias("entry"))
        .select(*_RECEIPT_KEYS, "entry.*")
    )
