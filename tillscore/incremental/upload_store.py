"""Storage for typed rows of uploaded files, where a re-upload supersedes the earlier rows."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct

from tillscore.operators.joins import skew_safe_join
from tillscore.sources.inputs import PARSERS, Aggregator
from tillscore.sources.landed import SCHEMAS
from tillscore.sources.uploads import (
    STATUS_SCHEMA,
    data_rows,
    filter_rejects,
    repartition_if_needed,
    status_rows,
)
from tillscore.storage.stored_table import StoredTable, create_empty_df
from tillscore.storage.workspace import materialise

_LOAD_KEYS = ["file_id", "load_id"]


class UploadStore:
    """Append-only store for the uploads of one of the three file tables.

    Each row is tagged with its load ID. An upload log, written last, determines which rows are
    current: for each path, a single load of its latest upload. This tolerates out-of-order,
    replayed and partially written batches, and replacing a file requires no rewrite.

    Each function in `summaries` aggregates rows by the keys passed to it plus any of its own. The
    results are stored with every load, for readers that do not need row-level data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_name: str,
        summaries: Mapping[str, Aggregator] | None = None,
    ):
        self._parse = PARSERS[table_name]
        self._summaries = dict(summaries or {})
        empty_df = self._parse_as_load(create_empty_df(spark, SCHEMAS[table_name]))
        self._rows = StoredTable(
            spark, f"{path}/rows", empty_df.schema.toNullable().toDDL()
        )
        self._log = StoredTable(
            spark, f"{path}/log", f"{STATUS_SCHEMA}, load_id string"
        )
        self._summary_tables = {
            name: StoredTable(
                spark,
                f"{path}/{name}",
                summarise(empty_df, _LOAD_KEYS).schema.toNullable().toDDL(),
            )
            for name, summarise in self._summaries.items()
        }

    def upsert(self, uploads: DataFrame, batch_label: str | None = None) -> None:
        """Parse and store uploads. The optional `batch_label` only avoids reparsing on replay."""
        if batch_label in self.batches():
            return
        appended_df = self._rows.append(
            self._parse_as_load(repartition_if_needed(uploads))
        )
        for name, summarise in self._summaries.items():
            self._summary_tables[name].append(
                summarise(data_rows(appended_df), _LOAD_KEYS)
            )
        self._log.append(status_rows(appended_df, "load_id"), batch_label)

    def unseen(self, uploads: DataFrame) -> DataFrame:
        """Return the uploads that are not stored yet, regardless of arrival time."""
        new_file_ids = uploads.select("file_id").join(
            self._log.read(), "file_id", "left_anti"
        )
        return uploads.join(materialise(new_file_ids, "unseen"), "file_id", "left_semi")

    def batches(self) -> list[str]:
        """Return the labels of the applied batches."""
        return self._log.batches()

    def files(self) -> DataFrame:
        """Return the latest file ID, its current load ID and the upload count for each path."""
        latest = F.max(struct("arrived_at", *_LOAD_KEYS))
        return (
            self._log.read()
            .groupBy("file_path")
            .agg(latest.alias("latest"), count_distinct("file_id").alias("uploads"))
            .select("file_path", "latest.file_id", "latest.load_id", "uploads")
        )

    def rows(self) -> DataFrame:
        """Return the typed rows of each path's latest upload."""
        return self._current(data_rows(self._rows.read())).drop("load_id")

    def summary(self, name: str) -> DataFrame:
        """Return the named summary for each path's latest upload."""
        return self._current(self._summary_tables[name].read()).drop("load_id")

    def rejects(self) -> DataFrame:
        """Return every rejected upload with its rejection reason."""
        return filter_rejects(self._log.read()).dropDuplicates(["file_id"])

    def compact(self) -> None:
        """Rewrite the row and summary tables to remove stale rows. Run this periodically."""
        for table in (self._rows, *self._summary_tables.values()):
            table.replace(self._current(table.read()))

    def _parse_as_load(self, uploads: DataFrame) -> DataFrame:
        return self._parse(uploads).withColumn("load_id", lit(uuid.uuid4().hex))

    def _current(self, df: DataFrame) -> DataFrame:
        return skew_safe_join(df, self.files(), _LOAD_KEYS, "left_semi")


def describe_checkout_files(store: UploadStore) -> DataFrame:
    """Return summary statistics for each transaction export path in the store."""
    file_stats = (
        store.rows()
        .groupBy("file_id")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("staff").alias("staff_count"),
            F.max("completed_at").alias("last_completed_at"),
        )
    )
    return (
        store.files()
        .join(file_stats, "file_id", "left")
        .select("file_path", "file_id", "uploads", *file_stats.drop("file_id").columns)
        .fillna(0)
    )
