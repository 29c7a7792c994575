"""A Parquet table with exactly-once batch updates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillscore.storage import files
from tillscore.storage.versions import VersionedFolder
from tillscore.storage.workspace import materialise

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REMEMBERED_BATCHES = 256
_FOLDERS_PER_TIER = 16


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows is empty."""
    null_columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


class StoredTable:
    """A table made up of the Parquet directories listed in its latest commit.

    Each update writes only its own rows and commits them atomically with its `batch_id`. An update
    whose ID is among the last 256 is skipped, so replaying a batch after a failure is idempotent.

    Compaction is tiered: once a partition has 16 directories in the same tier (compacted the same
    number of times), they are merged into one. Both the directory count and write amplification
    therefore grow logarithmically with the number of batches.

    `partition_by` names a low-cardinality date, numeric or boolean column, such as the week.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._schema = schema
        self._partition_by = partition_by
        self.columns = StructType.fromDDL(schema).names

    def folders(self) -> list[str]:
        """Return the active data directories, relative to the table path. Others are superseded."""
        return self._folder.current().get("folders", [])

    def batches(self) -> list[str]:
        """Return the IDs of the most recently committed batches, oldest first."""
        return self._folder.current().get("batches", [])

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot of the table, optionally limited to the given partitions."""
        folders = self.folders() if partitions is None else self._folders_of(partitions)
        return self._scan(folders)

    def partitions(self) -> set[str | None]:
        """Return the partition values as strings, using directory names without reading data."""
        names = map(self._partition_of, self.folders())
        return {None if name == _NULL_PARTITION else name for name in names}

    def partitions_of(self, rows: DataFrame) -> list[str | None]:
        """Return the distinct partition values in `rows` as strings."""
        values_df = rows.select(self._partition_by).distinct()
        return [
            row[0] for row in values_df.select(values_df[0].cast("string")).collect()
        ]

    def append(
        self, rows: DataFrame, batch_id: str | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Append rows and return a scan of the newly written data.

        With `rebalance=False` there is no shuffle, and each task writes one file per partition.
        """
        new_folders = self._write(rows, [], batch_id, rebalance=rebalance)
        self._combine_full_tiers()
        return self._scan(new_folders)

    def replace(
        self,
        rows: DataFrame,
        batch_id: str | None = None,
        partitions: Iterable | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `rows`."""
        superseded = (
            self.folders() if partitions is None else self._folders_of(partitions)
        )
        self._write(rows, superseded, batch_id)
        self._combine_full_tiers()

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: str | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing rows, changes)`."""
        changes = materialise(changes, "changes")
        affected_partitions = self.partitions_of(changes)
        self.replace(
            merge_fn(self.read(affected_partitions), changes),
            batch_id,
            affected_partitions,
        )

    def start_over(self) -> None:
        """Truncate the table and clear its batch history."""
        self._folder.commit(self._folder.next_version(), folders=[], batches=[])

    def _folders_of(self, partitions: Iterable) -> list[str]:
        values = {
            _NULL_PARTITION if value is None else str(value).lower()
            for value in partitions
        }
        return [
            folder for folder in self.folders() if self._partition_of(folder) in values
        ]

    def _partition_of(self, folder: str) -> str | None:
        return self._partition_by and folder.rpartition("=")[2]

    def _combine_full_tiers(self) -> None:
        commit = self._folder.current()
        tiers = dict.fromkeys(commit["folders"], 0) | commit.get("tiers", {})
        group_keys = {
            folder: (self._partition_of(folder), tier) for folder, tier in tiers.items()
        }
        group_sizes = Counter(group_keys.values())
        if to_compact := [
            folder
            for folder in group_keys
            if group_sizes[group_keys[folder]] >= _FOLDERS_PER_TIER
        ]:
            self._write(
                self._scan(to_compact),
                to_compact,
                None,
                tier=1 + max(map(tiers.get, to_compact)),
            )
            self._combine_full_tiers()

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, self._schema)
        root = self._folder.path
        reader = self._spark.read.schema(self._schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
            *self.columns
        )

    def _write(
        self,
        rows: DataFrame,
        superseded: list[str],
        batch_id: str | None,
        tier: int = 0,
        rebalance: bool = True,
    ) -> list[str]:
        commit = self._folder.current()
        batch_ids = commit.get("batches", [])
        if batch_id in batch_ids:
            return []
        version = self._folder.next_version()
        new_folders = self._write_files(rows.select(*self.columns), version, rebalance)
        folders = sorted(set(commit.get("folders", [])) - set(superseded)) + new_folders
        tiers = commit.get("tiers", {}) | dict.fromkeys(new_folders, tier)
        self._folder.commit(
            version,
            folders=folders,
            tiers={folder: tiers[folder] for folder in folders if tiers.get(folder)},
            batches=(
                batch_ids
                if batch_id is None
                else [*batch_ids, batch_id][-_REMEMBERED_BATCHES:]
            ),
        )
        return new_folders

    def _write_files(self, rows: DataFrame, version: str, rebalance: bool) -> list[str]:
        path = f"{self._folder.path}/{version}"
        if self._partition_by is None:
            rows.write.parquet(path)
            return [version]
        # Rebalancing avoids small files while still splitting skewed partitions across tasks.
        output_df = rows.hint("rebalance", self._partition_by) if rebalance else rows
        output_df.write.parquet(path, partitionBy=self._partition_by)
        partition_dirs = files.list_names(self._spark, path, f"{self._partition_by}=")
        return [f"{version}/{name}" for name in partition_dirs]
