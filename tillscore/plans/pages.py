"""Render one-sheets as HTML pages, with paths that are stable across runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    floor,
    format_string,
    initcap,
    lit,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from tillscore.functions.display import RECOMMENDATION_TEXT, advice_text, html_escape
from tillscore.operators.dayparts import OVERALL, PEAK
from tillscore.operators.joins import skew_safe_join
from tillscore.operators.ordering import running_total
from tillscore.plans.sheets import HEADINGS, sheet_sort_keys, with_display_text
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.fixed_files import ManagedFiles

_STYLE = (
    "body{font:14px system-ui,sans-serif;padding:1rem}"
    "table{border-spacing:0 2px}"
    "td,th{padding:.4em .8em;text-align:end}"
    "tr>:first-child,tr>:last-child{text-align:start;white-space:pre-wrap}"
)
_DOCUMENT_TEMPLATE = (
    '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>%s</title>'
    f"<style>{_STYLE}</style></head><body><h1>%s</h1>%s</body></html>"
)
_BODY_TEMPLATE = (
    "<p>%s</p><table><thead><tr>%s</tr></thead><tbody>%s</tbody></table><nav>%s</nav>"
)
_EMPTY_PAGE = (
    _DOCUMENT_TEMPLATE % ("Scorecard", "Scorecard", "<p>This page is now empty.</p>")
).encode()
_FILE_NAME_PATTERN = rf"({OVERALL}|{PEAK})-\d+\.html"

CHAIN_PAGES = ManagedFiles("pages", _FILE_NAME_PATTERN, _EMPTY_PAGE)
STORE_PAGES = ManagedFiles(
    "store_pages", rf"store--?\d+-{_FILE_NAME_PATTERN}", _EMPTY_PAGE
)


def with_pagination(
    sheets: DataFrame, settings: ReportSettings = DEFAULTS
) -> DataFrame:
    """Add `page_no` and `page_path` to chain-wide sheet rows, which must have a `report` column."""
    page_no = ceil(col("sheet_row") / settings.rows_per_page)
    path = format_string(f"{CHAIN_PAGES.folder}/%s-%d.html", "report", page_no)
    return sheets.withColumns({"page_no": page_no, "page_path": path})


def chain_pages(
    sheets: DataFrame,
    settings: ReportSettings = DEFAULTS,
    wording: Mapping[str, str] = RECOMMENDATION_TEXT,
) -> DataFrame:
    """Render the pages of both one-sheets. Peak pages show `progress` before the advice column."""
    title = format_string("%s scorecard, page %d", initcap("report"), "page_no")
    rows_df = with_pagination(sheets, settings)
    return _render_pages(
        rows_df, ["report"], [col("sheet_row")], title, settings, wording
    )


def render_store_pages(
    store_reports_df: DataFrame,
    settings: ReportSettings = DEFAULTS,
    wording: Mapping[str, str] = RECOMMENDATION_TEXT,
    paged: bool = True,
) -> DataFrame:
    """Render the pages of every store's reports.

    If `paged` is false, each report is a single page of unbounded size that must fit in one task.
    """
    sheet_keys = ["store_id", "report"]
    if paged:
        rows_df = running_total(store_reports_df, sheet_keys, sheet_sort_keys(), lit(1))
        page_no = floor(col("preceding") / settings.rows_per_page) + 1
    else:
        rows_df = store_reports_df
        page_no = lit(1).cast("long")
    path = format_string(
        f"{STORE_PAGES.folder}/store-%d-%s-%d.html", *sheet_keys, page_no
    )
    rows_df = with_display_text(rows_df).withColumns(
        {"page_no": page_no, "page_path": path, "progress": lit(None).cast("string")}
    )
    title = format_string("Store %d: %s scorecard, page %d", *sheet_keys, "page_no")
    return _render_pages(
        rows_df, sheet_keys, sheet_sort_keys(), title, settings, wording
    )


def publish_pages(pages_df: DataFrame, site: ManagedFiles, out_dir: str) -> None:
    """Write each page to its path. Stale pages from earlier runs are replaced with an empty page."""
    site.write(pages_df.select("page_path", "page").toDF("path", "content"), out_dir)


def read_pages(pages_df: DataFrame, site: ManagedFiles, out_dir: str) -> DataFrame:
    """Return `pages_df` with each `page` replaced by the content currently stored at its path."""
    stored_df = site.read(pages_df.sparkSession, out_dir).toDF("page_path", "page")
    joined_df = pages_df.drop("page").join(stored_df, "page_path", "left")
    return joined_df.withColumn("page", col("page").cast("string")).select(
        *pages_df.columns
    )


def describe_rules(settings: ReportSettings, report: str) -> str:
    """Return a human-readable description of the rules used to build a report."""
    rules = (
        f'Left out: "{settings.delivery_word}" and "{" ".join(settings.non_stop_words)}" orders, '
        f'and former staff. If any order is "{settings.in_store_word}", only those count. '
        f"The target is {settings.target_seconds:g} seconds, "
        f"and a rating needs at least {settings.min_txns} checkouts."
    )
    hours = ", ".join(map(str, settings.peak_hours))
    return (
        f"{rules} Peak hours, each to its last minute: {hours}."
        if report == PEAK
        else rules
    )


def _render_pages(
    rows_df: DataFrame,
    sheet_keys: Sequence[str],
    sort_keys: Sequence[Column],
    title: Column,
    settings: ReportSettings,
    wording: Mapping[str, str],
) -> DataFrame:
    entry = struct(
        struct(*sort_keys).alias("place"),
        "staff",
        _render_table_row(wording).alias("line"),
    )
    pages_df = rows_df.groupBy(*sheet_keys, "page_no", "page_path").agg(
        sort_array(collect_list(entry)).alias("entries"),
        (count("progress") > 0).alias("has_progress"),
    )
    last_pages_df = rows_df.groupBy(*sheet_keys).agg(
        F.max("page_no").alias("last_page")
    )

    *leading_headings, advice_heading = map(lit, HEADINGS.values())
    header = _cells(
        "th",
        *leading_headings,
        when(col("has_progress"), "Recent progress"),
        advice_heading,
    )
    peak_rules, overall_rules = (
        escape(describe_rules(settings, name), False) for name in (PEAK, OVERALL)
    )
    body = format_string(
        _BODY_TEMPLATE,
        when(col("report") == PEAK, peak_rules).otherwise(overall_rules),
        header,
        array_join("entries.line", ""),
        concat_ws(
            " ", _render_nav_link(-1, "Previous page"), _render_nav_link(1, "Next page")
        ),
    )
    return skew_safe_join(pages_df, last_pages_df, sheet_keys).select(
        *sheet_keys,
        "page_no",
        size("entries").cast("long").alias("staff_count"),
        element_at("entries.staff", 1).alias("first_staff"),
        element_at("entries.staff", -1).alias("last_staff"),
        "page_path",
        format_string(_DOCUMENT_TEMPLATE, title, title, body).alias("page"),
    )


def _render_table_row(wording: Mapping[str, str]) -> Column:
    staff, *metrics, recommendation_code = map(col, HEADINGS)
    advice = html_escape(advice_text(recommendation_code, wording))
    cells = _cells("td", html_escape(staff), *metrics, col("progress"), advice)
    return format_string(
        '<tr style="background:%s" class="%s">%s</tr>',
        "colour",
        recommendation_code,
        cells,
    )


def _cells(tag: str, *values: Column) -> Column:
    """Render each value as an HTML table cell, skipping nulls."""
    open_tag = lit(f"<{tag}>")
    close_tag = lit(f"</{tag}>")
    return concat_ws(
        "", *(concat(open_tag, value.cast("string"), close_tag) for value in values)
    )


def _render_nav_link(page_offset: int, text: str) -> Column:
    page_no = col("page_no") + page_offset
    file_prefix = regexp_extract("page_path", r"([^/]*-)\d+\.html", 1)
    link = format_string(f'<a href="%s%d.html">{text}</a>', file_prefix, page_no)
    return when(page_no.between(1, col("last_page")), link)
