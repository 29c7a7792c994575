"""Atomically publish the datasets of a report run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillscore.concurrency import run_concurrently
from tillscore.storage.versions import VersionedFolder

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark data source name and options for each output format.
_FORMATS = {
    "parquet": ("parquet", {}),
    "csv": (
        "csv",
        {
            "header": True,
            "escape": '"',
            "multiLine": True,
            "nullValue": "NULL",
            **_PRESERVE_WHITESPACE_OPTIONS,
        },
    ),
}


@dataclass(frozen=True)
class Dataset:
    """A DataFrame to publish, with its file format and partition columns."""

    rows: DataFrame
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def write(self, path: str) -> None:
        """Write the dataset to a new directory."""
        source, options = _FORMATS[self.file_format]
        self.rows.write.save(
            path, source, partitionBy=list(self.partition_by), **options
        )


class Publication:
    """A snapshot of the current run in an output directory, pinned at construction time."""

    def __init__(self, spark: SparkSession, out_dir: str):
        commit = VersionedFolder(spark, out_dir).current()
        if not commit:
            raise FileNotFoundError(f"nothing has been published in {out_dir}")
        self._spark = spark
        self._datasets = commit["datasets"]
        self.folder = f"{out_dir}/{commit['version']}"

    @property
    def names(self) -> list[str]:
        """The names of the published datasets."""
        return list(self._datasets)

    def read(self, name: str) -> DataFrame:
        """Read a dataset with its published schema, even if it is empty."""
        source, options = _FORMATS[self._datasets[name]["format"]]
        schema = StructType.fromJson(self._datasets[name]["schema"])
        df = self._spark.read.load(f"{self.folder}/{name}", source, schema, **options)
        return df.select(*schema.names)


def publish(
    spark: SparkSession, out_dir: str, datasets: Mapping[str, Dataset]
) -> Publication:
    """Publish the datasets as a new version of `out_dir`, creating the directory if needed.

    The datasets are committed atomically once all are written. Readers never see a mix of two
    runs, or stale rows from an earlier run for a dataset that is now empty.
    """
    folder = VersionedFolder(spark, out_dir)
    version = folder.next_version()
    run_concurrently(
        spark,
        *(
            partial(dataset.write, f"{out_dir}/{version}/{name}")
            for name, dataset in datasets.items()
        ),
    )
    manifest = {
        name: {"format": dataset.file_format, "schema": dataset.rows.schema.jsonValue()}
        for name, dataset in datasets.items()
    }
    folder.commit(version, datasets=manifest)
    return Publication(spark, out_dir)
