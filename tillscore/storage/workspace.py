"""Shared scratch space that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillscore.storage import files

_application_folders: dict[str, str] = {}
_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset and fall back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory that is cleaned up on application exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            scratch_dir = files.create_temporary_folder(spark, get_shared_folder(spark))
            _application_folders[app_id] = scratch_dir
    return f"{_application_folders[app_id]}/{label}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and return a scan of it.

    Use this when several steps share a result, so that the exports are read only once. It also
    gives the planner accurate size statistics, so the result is broadcast only if it is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like `materialise`, but preserve partitioning and order instead of providing size statistics.

    If the session has no checkpoint directory, this sets one in the application's scratch space.
    The caller's later checkpoints then go there too, and are deleted on application exit.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    return df.checkpoint()
