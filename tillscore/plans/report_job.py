"""End-to-end report job, from export files to published outputs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscore.concurrency import run_concurrently
from tillscore.insights.coaching import build_progress_from_totals
from tillscore.operators.dayparts import OVERALL, PEAK
from tillscore.operators.filters import keep_in_store_if_any
from tillscore.operators.scoring import Scorecards
from tillscore.plans import pages
from tillscore.plans.publishing import publish_scorecards
from tillscore.plans.scorecards import report_totals, scorecards_from_totals
from tillscore.plans.sheets import build_manager_sheets, union_sheets
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.sources import inputs
from tillscore.sources.uploads import IngestResult
from tillscore.storage.publication import Dataset, Publication
from tillscore.storage.workspace import materialise


def run_report(
    spark: SparkSession,
    transactions: str,
    fees: str | None,
    exclusions: str | None,
    out_dir: str,
    settings: ReportSettings = DEFAULTS,
    file_format: str = "parquet",
) -> Publication:
    """Read the exports, score the staff and replace the publication in `out_dir`.

    Checkouts are aggregated as they are parsed; individual rows are never materialised.

    Args:
        transactions: Path to the transaction CSVs: a file, directory, glob or table of uploads.
        fees: Path to the fee workbooks, in the same forms. Without any, all sign-ups are zero.
        exclusions: Path to the JSON former-staff lists, in the same forms. Without any, no staff
            are excluded.
        settings: Business rules, including the peak hours.
        file_format: Format of the published tables, "parquet" or "csv".
    """
    summarise = partial(report_totals, settings=settings)
    ingest_results = run_concurrently(
        spark,
        partial(inputs.summarise_checkouts, spark, transactions, summarise),
        partial(inputs.load_fee_lines, spark, fees),
        partial(inputs.load_former_staff, spark, exclusions),
    )
    return publish_run(
        dict(zip(inputs.PARSERS, ingest_results)), out_dir, settings, file_format
    )


def publish_run(
    sources: Mapping[str, IngestResult],
    out_dir: str,
    settings: ReportSettings = DEFAULTS,
    file_format: str = "parquet",
) -> Publication:
    """Publish the scorecards, thresholds, one-sheets, web pages and list of rejected files.

    `sources` maps checkout_files to its `report_totals`, fee_workbooks to its fee lines and
    exclusion_files to its former-staff entries. Pages are published after the datasets are
    committed.
    """
    cards, sheets = score_for_display(
        *(sources[table].rows for table in inputs.PARSERS), settings
    )
    rejects = inputs.union_rejects(
        {table: source.rejects for table, source in sources.items()}
    )
    extra_datasets = {
        f"one_sheet_{name}": Dataset(sheet, file_format)
        for name, sheet in sheets.items()
    }
    extra_datasets[inputs.REJECTED_FILES] = Dataset(rejects, file_format)
    publication, rendered_pages = run_concurrently(
        rejects.sparkSession,
        partial(publish_scorecards, cards, out_dir, file_format, extra_datasets),
        partial(pages.chain_pages, union_sheets(sheets), settings),
    )
    pages.publish_pages(rendered_pages, pages.CHAIN_PAGES, out_dir)
    return publication


def score_for_display(
    totals: DataFrame,
    fee_lines: DataFrame,
    former_staff: DataFrame | None,
    settings: ReportSettings = DEFAULTS,
) -> tuple[Scorecards, dict[str, DataFrame]]:
    """Build the scorecards and manager one-sheets from materialised `report_totals` output."""
    hourly_totals = totals.filter("NOT is_daily")

    def build_recent_progress() -> DataFrame:
        daily_totals = keep_in_store_if_any(totals.filter("is_daily"))
        progress_metrics = build_progress_from_totals(
            daily_totals, fee_lines, settings, former_staff
        )
        return materialise(progress_metrics.select("staff", "progress"), "progress")

    cards, progress = run_concurrently(
        totals.sparkSession,
        partial(
            scorecards_from_totals, hourly_totals, fee_lines, former_staff, settings
        ),
        build_recent_progress,
    )
    return cards, build_manager_sheets(cards, progress)


def read_sheets(
    publication: Publication, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Read and union both published one-sheets, adding each row's `page_path`."""
    sheets = {name: publication.read(f"one_sheet_{name}") for name in (OVERALL, PEAK)}
    return pages.with_pagination(union_sheets(sheets), settings).drop("page_no")
