"""User-facing output files with stable paths, such as web pages and workbooks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from tillscore.storage import files


@dataclass(frozen=True)
class ManagedFiles:
    """The files in one `folder` of a job's output whose names match a regular expression.

    The job owns the matching files and never modifies any others. Files are never deleted: a stale
    path stays valid and is overwritten with the `vacated` placeholder content.
    """

    folder: str
    name_pattern: str
    vacated: bytes

    def write(
        self, contents: DataFrame, out_dir: str, paths: DataFrame | None = None
    ) -> None:
        """Write each row's `content` to its `path`, relative to the output directory.

        Spark's writers generate their own file names, so tasks write through Arrow file systems
        instead. Task retries are idempotent. Pass the same paths as `paths` if listing them is
        cheaper than computing `contents`.
        """
        spark = contents.sparkSession
        contents = contents.select("path", col("content").cast("binary"))
        if files.exists(spark, f"{out_dir}/{self.folder}"):
            active_paths = (
                (contents if paths is None else paths).select("path").distinct()
            )
            stale_paths = (
                self.read(spark, out_dir)
                .select("path")
                .join(active_paths, "path", "left_anti")
            )
            contents = contents.union(
                stale_paths.withColumn("content", lit(self.vacated))
            )
        files.create_folder(spark, f"{out_dir}/{self.folder}")
        write_batches = partial(_write, files.qualify_path(spark, out_dir))
        contents.mapInArrow(write_batches, "path string").write.format("noop").mode(
            "append"
        ).save()

    def read(self, spark: SparkSession, out_dir: str) -> DataFrame:
        """Read the `path` and `content` of each managed file, including placeholders."""
        file_name = substring_index("path", "/", -1)
        return (
            spark.read.load(f"{out_dir}/{self.folder}", "binaryFile")
            .filter(file_name.rlike(rf"\A(?:{self.name_pattern})\z"))
            .select(concat(lit(f"{self.folder}/"), file_name).alias("path"), "content")
        )


def _write(out_uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if out_uri.startswith("file:"):
        file_system = fs.LocalFileSystem()
        root = out_uri.removeprefix("file:")
    else:
        file_system, root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", out_uri))
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with file_system.open_output_stream(f"{root}/{path}") as stream:
                stream.write(content.as_buffer())
        yield batch.select(["path"])
