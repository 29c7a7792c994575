"""Refresh the published reports as stores upload files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillscore.concurrency import run_concurrently
from tillscore.incremental.upload_store import UploadStore
from tillscore.plans.report_job import publish_run
from tillscore.plans.scorecards import report_totals
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.sources.uploads import IngestResult
from tillscore.storage.publication import Publication
from tillscore.streaming.arrivals import process_available_batches


def refresh_reports(
    uploads: Mapping[str, DataFrame],
    job_dir: str,
    out_dir: str,
    settings: ReportSettings = DEFAULTS,
    file_format: str = "parquet",
) -> Publication:
    """Ingest the uploads received since the last refresh and publish a full report run.

    `uploads` holds a stream for each of checkout_files, fee_workbooks and exclusion_files. Every
    file is parsed once. A single new row or staff exclusion can change everyone's tier, so scores
    are fully recomputed, but from stored per-upload totals rather than raw checkouts. Those totals
    depend on the target and the channel keywords, so changing either requires a new `job_dir`.
    """
    spark = uploads["checkout_files"].sparkSession

    def ingest_table(table: str, **summaries) -> UploadStore:
        table_dir = f"{job_dir}/{table}"
        store = UploadStore(spark, table_dir, table, summaries)
        process_available_batches(uploads[table], table_dir, store.upsert)
        return store

    checkouts, fees, exclusions = run_concurrently(
        spark,
        partial(
            ingest_table,
            "checkout_files",
            totals=partial(report_totals, settings=settings),
        ),
        partial(ingest_table, "fee_workbooks"),
        partial(ingest_table, "exclusion_files"),
    )
    sources = {
        "checkout_files": IngestResult(
            checkouts.summary("totals"), checkouts.rejects()
        ),
        "fee_workbooks": IngestResult(fees.rows(), fees.rejects()),
        "exclusion_files": IngestResult(exclusions.rows(), exclusions.rejects()),
    }
    return publish_run(sources, out_dir, settings, file_format)
