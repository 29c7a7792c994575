"""Export each store's reports as an XLSX workbook that its manager can sort and filter."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, format_string, when

from tillscore.functions.display import RECOMMENDATION_TEXT, advice_text
from tillscore.operators.dayparts import OVERALL, PEAK
from tillscore.operators.scoring import REPORT_COLUMNS
from tillscore.operators.tuning import repartition_for_fanout
from tillscore.plans.sheets import HEADINGS
from tillscore.settings import DEFAULTS, ReportSettings
from tillscore.storage.fixed_files import ManagedFiles
from tillscore.storage.xlsx import build_workbook

_HEADER = list(HEADINGS.values())

WORKBOOKS = ManagedFiles(
    "workbooks", r"store--?\d+\.xlsx", build_workbook([("Overall", [_HEADER])])
)


def publish_workbooks(
    store_reports: DataFrame,
    out_dir: str,
    settings: ReportSettings = DEFAULTS,
    wording: Mapping[str, str] = RECOMMENDATION_TEXT,
) -> DataFrame:
    """Write one workbook per store to a fixed path and return each with row counts and thresholds.

    Each workbook is a single file, so a single task writes it. Spark sorts the rows, and the task
    keeps only the compressed output in memory.
    """
    peak_sheet_name = (
        "Peak_3to7pm" if settings.peak_hours == DEFAULTS.peak_hours else "Peak"
    )
    report_df = store_reports.withColumns(
        {
            "path": format_string(f"{WORKBOOKS.folder}/store-%d.xlsx", "store_id"),
            "sheet": when(col("report") == PEAK, peak_sheet_name).otherwise("Overall"),
            "recommendation": advice_text(col("recommendation"), wording),
        }
    )
    run_time = datetime.now(timezone.utc).isoformat(" ", "seconds")
    sorted_df = repartition_for_fanout(report_df, "path").sortWithinPartitions(
        "path", "sheet", "staff"
    )
    workbooks_df = sorted_df.mapInArrow(
        partial(_build_workbooks, run_time), "path string, content binary"
    )
    WORKBOOKS.write(workbooks_df, out_dir, report_df.select("path"))

    summary_df = report_df.groupBy("store_id", "path", "p25", "p75").agg(
        *(
            count_if(col("report") == name).alias(f"{name}_rows")
            for name in (OVERALL, PEAK)
        )
    )
    return summary_df.join(
        WORKBOOKS.read(report_df.sparkSession, out_dir), "path", "left"
    ).select(
        "store_id",
        "overall_rows",
        "peak_rows",
        "p25",
        "p75",
        col("content").alias("workbook"),
    )


def _build_workbooks(
    run_time: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (path, *quartiles), store_rows in groupby(
        rows, itemgetter("path", "p25", "p75")
    ):
        report_sheets = (
            (name, chain([_HEADER], map(itemgetter(*REPORT_COLUMNS), sheet_rows)))
            for name, sheet_rows in groupby(store_rows, itemgetter("sheet"))
        )
        thresholds_sheet = (
            "Thresholds",
            [("p25", "p75", "Generated at"), (*quartiles, run_time)],
        )
        content = build_workbook(chain(report_sheets, [thresholds_sheet]))
        yield pa.record_batch({"path": [path], "content": [content]})
