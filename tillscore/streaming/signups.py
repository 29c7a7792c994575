"""Streaming jobs that deduplicate sign-ups from fee exports and match them to checkouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    broadcast,
    col,
    collect_set,
    count,
    every,
    explode,
    lit,
    when,
)

from tillscore.functions.clock import HOUR, to_calendar_date, interval, time_bucket
from tillscore.operators.filters import filter_signup_lines, filter_not_null
from tillscore.operators.joins import skew_safe_join
from tillscore.storage.stored_table import StoredTable
from tillscore.storage.workspace import materialise
from tillscore.streaming.arrivals import process_available_batches

# Maximum time between a fee and a checkout with the same receipt number for them to match.
MATCH_WINDOW_SECONDS = HOUR

# Batches of up to this many rows have their receipt keys broadcast to pre-filter the sign-ups.
_SMALL_BATCH_ROWS = 100_000

_RECEIPT_KEY = ["store_id", "receipt_id"]
_EVENT_COLUMNS = ["is_fee", *_RECEIPT_KEY, "staff", "at", "seconds"]
_EVENT_SCHEMA = (
    "is_fee boolean, store_id bigint, receipt_id string, staff string, at timestamp_ntz, "
    "seconds double, batch string, day date"
)
_MATCH_SCHEMA = (
    "store_id bigint, receipt_id string, fee_staff string, fee_at timestamp_ntz, "
    "checkout_staff string, completed_at timestamp_ntz, seconds double"
)


def update_signup_feed(fee_lines: DataFrame, job_dir: str) -> DataFrame:
    """Append each (staff, receipt_id) pair to the feed in the first micro-batch that contains it.

    The feed table serves as the deduplication state. Before any shuffle, it is filtered to the
    batch's own pairs, and duplicate fee lines are combined map-side.
    """
    feed_table = StoredTable(
        fee_lines.sparkSession, f"{job_dir}/feed", "staff string, receipt_id string"
    )

    def append_new_signups(batch_df: DataFrame, batch_id: str) -> None:
        batch_signups = materialise(batch_df.distinct(), "signups")
        existing_signups = feed_table.read().join(
            batch_signups, feed_table.columns, "left_semi"
        )
        feed_table.append(
            batch_signups.join(existing_signups, feed_table.columns, "left_anti"),
            batch_id,
        )

    process_available_batches(
        filter_signup_lines(fee_lines).select(*feed_table.columns),
        job_dir,
        append_new_signups,
    )
    return feed_table.read()


def update_signup_matches(
    checkouts: DataFrame, fee_lines: DataFrame, job_dir: str
) -> DataFrame:
    """Append each distinct match of a sign-up and its checkout, regardless of arrival order.

    Either side can be arbitrarily late, so a stream-stream join would keep every checkout in state.
    Instead, both sides are written once, without a shuffle, to a table partitioned by day. A
    batch's checkouts are shuffled once to find those whose receipt has a sign-up. Only those
    checkouts and the batch's sign-ups are looked up in the stored events and passed to the join.
    """
    spark = checkouts.sparkSession
    events_table = StoredTable(spark, f"{job_dir}/events", _EVENT_SCHEMA, "day")
    matches_table = StoredTable(spark, f"{job_dir}/matches", _MATCH_SCHEMA)

    def append_new_matches(batch_df: DataFrame, batch_id: str) -> None:
        existing_days = events_table.partitions()
        batch_events, row_count, candidate_days = _store_batch(
            events_table, batch_df, batch_id
        )
        stored_days = sorted(existing_days.intersection(candidate_days))
        nearby_events = events_table.read(candidate_days)

        new_events = materialise(
            _filter_signup_events(
                batch_events, row_count, nearby_events.filter("is_fee")
            ),
            "arrived",
        )
        events_to_match = new_events.withColumn("is_new", lit(True))
        if stored_days:
            prior_events = nearby_events.filter(col("batch") != batch_id)
            candidate_events = _find_candidate_events(
                events_table, prior_events, new_events, stored_days
            )
            events_to_match = events_to_match.union(
                candidate_events.withColumn("is_new", lit(False))
            )
        # A duplicate of an event from an earlier batch is not new: it has already been matched.
        deduped_events = events_to_match.groupBy(*_EVENT_COLUMNS).agg(
            every("is_new").alias("is_new")
        )
        matches_table.append(
            _find_new_matches(materialise(deduped_events, "events"), stored_days),
            batch_id,
        )

    process_available_batches(
        _build_events(checkouts, fee_lines), job_dir, append_new_matches
    )
    return matches_table.read()


def _build_events(checkouts: DataFrame, fee_lines: DataFrame) -> DataFrame:
    common_columns = ["store_id", "receipt_id", "staff"]
    checkout_events = checkouts.filter(col("receipt_id").isNotNull()).select(
        lit(False).alias("is_fee"),
        *common_columns,
        col("completed_at").alias("at"),
        "seconds",
    )
    fee_events = filter_signup_lines(fee_lines).select(
        lit(True), *common_columns, "fee_at", lit(None)
    )
    return filter_not_null(checkout_events.union(fee_events), "at").withColumn(
        "day", to_calendar_date(col("at"))
    )


def _store_batch(
    events_table: StoredTable, batch_df: DataFrame, batch_id: str
) -> tuple[DataFrame, int, list[str]]:
    """Write a batch idempotently and return its stored rows, row count and candidate match days.

    The count and days are observed during the write. Only a replayed batch is read to compute them.
    """
    first_days, last_days = map(collect_set, _match_day_bounds())
    candidate_days = array_union(first_days, last_days).cast("array<string>")
    metric_exprs = [count("*").alias("size"), candidate_days.alias("days")]
    if batch_id in events_table.batches():
        batch_events = events_table.read().filter(col("batch") == batch_id)
        metrics = batch_events.agg(*metric_exprs).first()
    else:
        observation = Observation()
        observed_df = batch_df.withColumn("batch", lit(batch_id)).observe(
            observation, *metric_exprs
        )
        batch_events = events_table.append(observed_df, batch_id, rebalance=False)
        metrics = observation.get
    return batch_events, metrics["size"], metrics["days"]


def _match_day_bounds() -> tuple[Column, Column]:
    """Return the first and last day (often equal) that can hold an event's matches or duplicates."""
    event_time = col("at")
    match_window = interval(MATCH_WINDOW_SECONDS)
    return to_calendar_date(event_time - match_window), to_calendar_date(
        event_time + match_window
    )


def _get_candidate_days(events: DataFrame) -> DataFrame:
    """Return each event's receipt key with the one or two days to search for matches or duplicates."""
    days = array_distinct(array(*_match_day_bounds()))
    return events.select(*_RECEIPT_KEY, explode(days).alias("day"))


def _filter_signup_events(
    batch_events: DataFrame, row_count: int, signups: DataFrame
) -> DataFrame:
    """Keep the batch's fee events and the checkouts whose receipt key appears in `signups`."""
    signup_keys = signups.select(*_RECEIPT_KEY)
    if row_count <= _SMALL_BATCH_ROWS:
        signup_keys = signup_keys.join(
            broadcast(batch_events.select(*_RECEIPT_KEY)), _RECEIPT_KEY, "left_semi"
        )
    events = batch_events.select(*_EVENT_COLUMNS)
    # The key set grows with the store chain. A shuffle hash join splits it across tasks and avoids
    # sorting the checkouts.
    checkout_events = events.filter("NOT is_fee").join(
        signup_keys.hint("shuffle_hash"), _RECEIPT_KEY, "left_semi"
    )
    return events.filter("is_fee").unionByName(checkout_events)


def _find_candidate_events(
    events_table: StoredTable,
    prior_events: DataFrame,
    new_events: DataFrame,
    stored_days: list[str],
) -> DataFrame:
    """Return the stored events that a new event may match or duplicate.

    Lookup keys for days with no stored data are dropped first, so the rest can often be broadcast.
    Day partitions with no lookup keys are pruned from the scan.
    """
    candidate_keys = _get_candidate_days(new_events).filter(
        col("day").isin(stored_days)
    )
    lookup_keys = materialise(candidate_keys.distinct(), "receipts")
    pruned_events = prior_events.filter(
        col("day").isin(events_table.partitions_of(lookup_keys))
    )
    return pruned_events.join(lookup_keys, [*_RECEIPT_KEY, "day"], "left_semi").select(
        *_EVENT_COLUMNS
    )


def _find_new_matches(events: DataFrame, stored_days: list[str]) -> DataFrame:
    """Return the matches in which the fee or the checkout is flagged `is_new`.

    The join key includes a time bucket to avoid a Cartesian product on heavily reused receipt
    numbers, and `fee_is_new` to avoid matching their old events again. Every checkout is joined to
    the new fees. Only new checkouts whose match window overlaps `stored_days` are also joined to
    the old fees.
    """
    match_window = interval(MATCH_WINDOW_SECONDS)
    bucket_seconds = 2 * MATCH_WINDOW_SECONDS
    event_time = col("at")
    first_day, last_day = _match_day_bounds()
    can_match_old_fees = col("is_new") & (
        first_day.isin(stored_days) | last_day.isin(stored_days)
    )
    fee_is_new_values = when(can_match_old_fees, lit([True, False])).otherwise(
        lit([True])
    )
    checkouts = events.filter("NOT is_fee").select(
        "store_id",
        "receipt_id",
        time_bucket(event_time, bucket_seconds).alias("slot"),
        explode(fee_is_new_values).alias("fee_is_new"),
        col("staff").alias("checkout_staff"),
        event_time.alias("completed_at"),
        "seconds",
    )
    buckets = array(
        time_bucket(event_time - match_window, bucket_seconds),
        time_bucket(event_time + match_window, bucket_seconds),
    )
    signups = events.filter("is_fee").select(
        "store_id",
        "receipt_id",
        explode(buckets).alias("slot"),
        col("is_new").alias("fee_is_new"),
        col("staff").alias("fee_staff"),
        event_time.alias("fee_at"),
    )
    return (
        skew_safe_join(
            signups,
            checkouts,
            ["store_id", "receipt_id", "slot", "fee_is_new"],
            "inner",
        )
        .filter(
            col("completed_at").between(
                col("fee_at") - match_window, col("fee_at") + match_window
            )
        )
        .drop("slot", "fee_is_new")
    )
