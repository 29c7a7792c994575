"""Track late-arriving checkouts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillscore.functions.clock import HOUR, to_calendar_date, interval, to_week_start
from tillscore.operators.filters import filter_not_null
from tillscore.operators.joins import upsert
from tillscore.storage.stored_table import StoredTable
from tillscore.streaming.arrivals import process_available_batches

LATE_AFTER_SECONDS = 48 * HOUR

_SCHEMA = (
    "store_id bigint, work_date date, txns bigint, late_txns bigint, "
    "first_arrived_at timestamp_ntz, last_arrived_at timestamp_ntz, week_start date"
)


def update_late_arrivals(checkouts: DataFrame, job_dir: str) -> DataFrame:
    """Upsert late checkout counts and first and last arrival times per store and trading day."""
    table = StoredTable(
        checkouts.sparkSession, f"{job_dir}/days", _SCHEMA, "week_start"
    )
    is_late = col("arrived_at") > col("completed_at") + interval(LATE_AFTER_SECONDS)
    daily_stats = (
        filter_not_null(checkouts, "completed_at")
        .groupBy("store_id", to_calendar_date(col("completed_at")).alias("work_date"))
        .agg(
            count("*").alias("txns"),
            count_if(is_late).alias("late_txns"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .withColumn("week_start", to_week_start(col("work_date")))
    )
    upsert_fn = partial(upsert, keys=["store_id", "work_date"])
    process_available_batches(
        daily_stats,
        job_dir,
        lambda df, batch_id: table.merge(df, upsert_fn, batch_id),
        "update",
    )
    return table.read().drop("week_start")
