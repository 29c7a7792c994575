"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def get_or_create_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to `spark-submit` and cluster defaults."""
    builder = (
        SparkSession.builder.appName("tillscore")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording a Python call site for every column expression slows plan building.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Late data must be counted, so streaming state is never evicted. Keep it off-heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        .config(map=dict(config or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
