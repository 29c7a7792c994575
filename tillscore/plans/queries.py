"""Report queries. Each query takes a SparkSession and the directory of landed tables.

Queries that publish also take an `out_dir`, which defaults to a scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscore.functions.channels import ORDER_COLUMNS
from tillscore.functions.clock import to_calendar_date
from tillscore.operators.dayparts import OVERALL, PEAK, Dayparts
from tillscore.operators.filters import filter_reportable_checkouts
from tillscore.operators.former_staff import staff_directory
from tillscore.operators.scoring import REPORT_COLUMNS, rescore_without_former_staff
from tillscore.operators.signups import signup_report
from tillscore.operators.speed import speed_report
from tillscore.plans import pages, publishing, scorecards, sheets
from tillscore.plans.report_job import run_report, score_for_display
from tillscore.plans.scorecards import OVERALL_ONLY, build_scorecards
from tillscore.plans.workbooks import publish_workbooks
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.sources.inputs import load_fee_lines
from tillscore.sources.landed import LandedTables
from tillscore.storage.publication import Dataset, publish
from tillscore.storage.workspace import materialise, new_scratch_path

DAYPARTS = {
    "morning": range(5, 12),
    "midday": range(12, 15),
    "peak": range(15, 20),
    "late": (*range(20, 24), *range(0, 5)),
}


def counted_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkouts that pass the channel rules, excluding those by former staff."""
    tables = LandedTables(spark, data_dir)
    return filter_reportable_checkouts(tables.checkouts, tables.former_staff).select(
        "receipt_id",
        "store_id",
        "staff",
        "seconds",
        "completed_at",
        "hour_of_day",
        *ORDER_COLUMNS,
        "arrived_at",
    )


def staff_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct staff name with its normalised key and a former-staff flag."""
    return staff_directory(*LandedTables(spark, data_dir).exports)


def speed_by_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkout count, mean time, share within target and speed tier for current staff."""
    tables = LandedTables(spark, data_dir)
    return speed_report(tables.checkouts, tables.former_staff)


def acquisitions_by_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loyalty sign-up count, fee total and first and last sign-up time for current staff."""
    tables = LandedTables(spark, data_dir)
    return signup_report(tables.fee_lines, tables.former_staff)


def overall_scorecard(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return speed and sign-up metrics, tiers and a coaching recommendation for current staff."""
    exports = LandedTables(spark, data_dir).exports
    return build_scorecards(*exports, settings, OVERALL_ONLY).report(OVERALL)


def peak_scorecard(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Return the scorecard for `settings.peak_hours`, scored against the overall thresholds."""
    return build_scorecards(*LandedTables(spark, data_dir).exports, settings).report(
        PEAK
    )


def thresholds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier thresholds (quartiles of sign-ups per 100 checkouts) and run timestamp."""
    cards = build_scorecards(
        *LandedTables(spark, data_dir).exports, dayparts=OVERALL_ONLY
    )
    return publishing.thresholds_with_timestamp(cards)


def one_sheet_overall(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the overall scorecard sorted, formatted and coloured for display."""
    return _publish_and_read_sheet(overall_scorecard(spark, data_dir), out_dir)


def one_sheet_peak(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return the peak scorecard sorted, formatted and coloured for display."""
    return _publish_and_read_sheet(peak_scorecard(spark, data_dir), out_dir)


def _publish_and_read_sheet(scorecard: DataFrame, out_dir: str | None) -> DataFrame:
    spark = scorecard.sparkSession
    datasets = {"one_sheet": Dataset(sheets.build_one_sheet(scorecard))}
    publication = publish(
        spark, out_dir or new_scratch_path(spark, "one-sheet"), datasets
    )
    return publication.read("one_sheet").orderBy("sheet_row")


def publish_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the overall, peak and thresholds datasets, then read them back."""
    cards = build_scorecards(*LandedTables(spark, data_dir).exports)
    publication = publishing.publish_scorecards(
        cards, out_dir or new_scratch_path(spark, "reports")
    )
    return publishing.read_datasets(publication)


def report_run_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full report job on the uploaded files and return both published scorecards."""
    tables = LandedTables(spark, data_dir)
    publication = run_report(
        spark,
        transactions=tables.path("checkout_files"),
        fees=tables.path("fee_workbooks"),
        exclusions=tables.path("exclusion_files"),
        out_dir=out_dir or new_scratch_path(spark, "reports"),
    )
    return publishing.read_scorecards(publication)


def refresh_on_exclusion_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    changed_on: date = date(2024, 3, 4),
) -> DataFrame:
    """Publish with the former-staff list from before `changed_on`, republish and compare.

    The second publication uses the current list. Excluding more staff shifts the quartiles, so
    the remaining staff can change tier.
    """
    checkouts, fee_lines, former_staff = LandedTables(spark, data_dir).exports
    out_dir = out_dir or new_scratch_path(spark, "reports")
    prior_former_staff = former_staff.filter(
        to_calendar_date(col("arrived_at")) < changed_on
    )
    cards = build_scorecards(checkouts, fee_lines, prior_former_staff)
    old = publishing.publish_scorecards(cards, out_dir)
    new = publishing.publish_scorecards(
        rescore_without_former_staff(cards, former_staff), out_dir
    )
    return publishing.compare_publications(old, new)


def store_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return each store's overall and peak reports, using per-store thresholds."""
    cards = scorecards.build_store_scorecards(*LandedTables(spark, data_dir).exports)
    publication = publishing.publish_store_reports(
        cards, out_dir or new_scratch_path(spark, "stores")
    )
    return publication.read(publishing.STORE_REPORTS)


def publish_report_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ReportSettings = DEFAULTS,
) -> DataFrame:
    """Publish both one-sheets as web pages at stable paths, then read them back."""
    checkouts, fee_lines, former_staff = LandedTables(spark, data_dir).exports
    totals = materialise(
        scorecards.report_totals(checkouts, settings=settings), "totals"
    )
    _, sheets_by_report = score_for_display(totals, fee_lines, former_staff, settings)
    rendered_pages = pages.chain_pages(sheets.union_sheets(sheets_by_report), settings)
    out_dir = out_dir or new_scratch_path(spark, "site")
    pages.publish_pages(rendered_pages, pages.CHAIN_PAGES, out_dir)
    return pages.read_pages(rendered_pages, pages.CHAIN_PAGES, out_dir)


def store_sheet_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return each store's two one-sheets as unpaginated web pages for its manager."""
    return _publish_and_read_store_pages(spark, data_dir, out_dir, False).drop(
        "page_no", "page_path"
    )


def paged_store_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return each store's one-sheets, paginated at 100 rows to support large stores."""
    return _publish_and_read_store_pages(spark, data_dir, out_dir, True)


def _publish_and_read_store_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None, paged: bool
) -> DataFrame:
    cards = scorecards.build_store_scorecards(*LandedTables(spark, data_dir).exports)
    rendered_pages = pages.render_store_pages(cards.all_reports(), paged=paged)
    out_dir = out_dir or new_scratch_path(spark, "store-pages")
    pages.publish_pages(rendered_pages, pages.STORE_PAGES, out_dir)
    return pages.read_pages(rendered_pages, pages.STORE_PAGES, out_dir)


def store_report_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return each store's reports and thresholds as a spreadsheet workbook."""
    cards = scorecards.build_store_scorecards(*LandedTables(spark, data_dir).exports)
    return publish_workbooks(
        cards.all_reports(), out_dir or new_scratch_path(spark, "workbooks")
    )


def weekly_scorecards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill and return one scorecard per week, for the weekly coaching reviews."""
    cards = scorecards.build_weekly_scorecards(*LandedTables(spark, data_dir).exports)
    path = out_dir or new_scratch_path(spark, "weekly")
    return publishing.write_weekly_scorecards(cards, path).read()


def daypart_scorecards(
    spark: SparkSession, data_dir: str, dayparts: Dayparts = DAYPARTS
) -> DataFrame:
    """Return one scorecard per daypart, scored against the overall thresholds."""
    cards = build_scorecards(*LandedTables(spark, data_dir).exports, dayparts=dayparts)
    daypart_rows = cards.rows.filter(col("report") != OVERALL)
    return daypart_rows.select(col("report").alias("daypart"), *REPORT_COLUMNS)


def peak_scorecard_programme_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak scorecard for programme fees only, with the count of excluded receipts."""
    cards = scorecards.build_programme_peak_scorecards(
        *LandedTables(spark, data_dir).exports
    )
    return cards.report(PEAK, "other_receipts")


def scorecard_without_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall scorecard when no fee workbook is found, so all sign-ups are zero."""
    tables = LandedTables(spark, data_dir)
    empty_fee_lines = load_fee_lines(
        spark, new_scratch_path(spark, "no-workbooks")
    ).rows
    cards = build_scorecards(
        tables.checkouts, empty_fee_lines, tables.former_staff, dayparts=OVERALL_ONLY
    )
    return cards.report(OVERALL)


def scorecard_with_former_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both scorecards with former staff included in the rows and thresholds."""
    tables = LandedTables(spark, data_dir)
    return build_scorecards(
        tables.checkouts, tables.fee_lines, former_staff=None
    ).all_reports()


def scorecard_merged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall scorecard with staff grouped by normalised name key."""
    cards = scorecards.build_merged_name_scorecards(
        *LandedTables(spark, data_dir).exports
    )
    return cards.report(OVERALL, "spellings")


def scorecard_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall scorecard after deduplicating checkouts from overlapping exports."""
    cards = scorecards.build_deduplicated_scorecards(
        *LandedTables(spark, data_dir).exports
    )
    return cards.report(OVERALL, "repeats_removed")
