"""Command-line interface. Run `python -m tillscore --help` for usage."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscore.audits import queries as audits
from tillscore.incremental import queries as incremental
from tillscore.insights import queries as insights
from tillscore.models import queries as models
from tillscore.plans import queries as reports
from tillscore.plans import steps
from tillscore.plans.report_job import run_report
from tillscore.session import get_or_create_session
from tillscore.settings import DEFAULTS, PEAK_FEE_MODES, ReportSettings, validate_hours
from tillscore.sources import queries as sources
from tillscore.sources.inputs import PARSERS, REJECTED_FILES, load_former_staff
from tillscore.storage.publication import Dataset, Publication, publish
from tillscore.storage.versions import VersionedFolder
from tillscore.streaming import lateness, shifts, signups, speed
from tillscore.streaming.arrivals import (
    read_checkout_stream,
    read_fee_line_stream,
    read_table_stream,
)
from tillscore.streaming.refresh import refresh_reports

# Job name -> (job function, inputs passed positionally before the state directory).
STREAM_JOBS = {
    "speed": (speed.update_speed_report, ("checkouts", "former_staff")),
    "alerts": (speed.update_slowdown_alerts, ("checkouts",)),
    "lateness": (lateness.update_late_arrivals, ("checkouts",)),
    "shifts": (shifts.update_shifts, ("checkouts",)),
    "signups": (signups.update_signup_feed, ("fee_lines",)),
    "matches": (signups.update_signup_matches, ("checkouts", "fee_lines")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries over the landed tables, keyed by function name."""
    return {
        name: function
        for module in (reports, sources, audits, insights, models, incremental, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscore", description="Staff scorecards on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    report = subparsers.add_parser(
        "report", help="publish the reports from export files"
    )
    report.add_argument(
        "--transactions", required=True, help="transaction CSV, folder or glob"
    )
    report.add_argument("--fees", help="fee workbook, folder or glob")
    report.add_argument(
        "--exclusions", help="JSON list of former staff, folder or glob"
    )
    report.set_defaults(run=_report)

    refresh = subparsers.add_parser(
        "refresh", help="land new uploads and publish the reports again"
    )
    refresh.add_argument(
        "--inbox", required=True, help=f"folder that holds {', '.join(PARSERS)}"
    )
    refresh.add_argument(
        "--state", required=True, help="folder for checkpoints and landed rows"
    )
    refresh.set_defaults(run=_refresh)

    stream = subparsers.add_parser(
        "stream", help="bring one streaming job's table up to date"
    )
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder that holds checkouts and fee_lines"
    )
    stream.add_argument(
        "--state", required=True, help="folder for the checkpoint and the table"
    )
    stream.add_argument(
        "--exclusions", help="JSON list of former staff, for the speed job"
    )
    stream.set_defaults(run=_stream)

    query = subparsers.add_parser("query", help="publish the result of one query")
    query.add_argument(
        "name", choices=get_query_registry(), metavar="name", help="see `queries`"
    )
    query.add_argument("--tables", required=True, help="folder of landed tables")
    query.set_defaults(run=_query)

    subparsers.add_parser("queries", help="list the queries").set_defaults(
        run=_list_queries
    )

    superseded = subparsers.add_parser(
        "superseded", help="list old versions that can be expired"
    )
    superseded.add_argument("folder", help="an output folder or a stored table")
    superseded.set_defaults(run=_list_superseded)

    for subparser in (report, refresh, query):
        subparser.add_argument("--out", required=True, help="folder to publish in")
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
    for subparser in (report, refresh):
        subparser.add_argument(
            "--peak-hours",
            type=hours,
            default=DEFAULTS.peak_hours,
            help="such as 15,16,17",
        )
        subparser.add_argument(
            "--peak-fees", choices=PEAK_FEE_MODES, default=DEFAULTS.peak_fees
        )
        subparser.add_argument(
            "--rows-per-page", type=int, default=DEFAULTS.rows_per_page
        )
    return parser


def hours(text: str) -> tuple[int, ...]:
    """Parse and validate a comma-separated list of hours of the day."""
    return validate_hours(int(part) for part in text.split(","))


def _settings(arguments: argparse.Namespace) -> ReportSettings:
    return ReportSettings(
        peak_hours=arguments.peak_hours,
        peak_fees=arguments.peak_fees,
        rows_per_page=arguments.rows_per_page,
    )


def _report(arguments: argparse.Namespace) -> None:
    paths = arguments.transactions, arguments.fees, arguments.exclusions, arguments.out
    _print_publication_summary(
        run_report(
            get_or_create_session(), *paths, _settings(arguments), arguments.format
        )
    )


def _refresh(arguments: argparse.Namespace) -> None:
    spark = get_or_create_session()
    upload_streams = {
        table: read_table_stream(spark, f"{arguments.inbox}/{table}", table)
        for table in PARSERS
    }
    paths = arguments.state, arguments.out
    _print_publication_summary(
        refresh_reports(upload_streams, *paths, _settings(arguments), arguments.format)
    )


def _stream(arguments: argparse.Namespace) -> None:
    spark = get_or_create_session()
    source_readers = {
        "checkouts": lambda: read_checkout_stream(
            spark, f"{arguments.inbox}/checkouts"
        ),
        "fee_lines": lambda: read_fee_line_stream(
            spark, f"{arguments.inbox}/fee_lines"
        ),
        "former_staff": lambda: load_former_staff(spark, arguments.exclusions).rows,
    }
    job, input_names = STREAM_JOBS[arguments.name]
    job(*(source_readers[name]() for name in input_names), arguments.state).show()


def _query(arguments: argparse.Namespace) -> None:
    spark = get_or_create_session()
    query = get_query_registry()[arguments.name]
    writes_tables = "out_dir" in inspect.signature(query).parameters
    options = {"out_dir": f"{arguments.out}/tables"} if writes_tables else {}
    result = Dataset(query(spark, arguments.tables, **options), arguments.format)
    _print_publication_summary(publish(spark, arguments.out, {arguments.name: result}))


def _list_queries(_arguments: argparse.Namespace) -> None:
    for name, query in get_query_registry().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _list_superseded(arguments: argparse.Namespace) -> None:
    for path in VersionedFolder(get_or_create_session(), arguments.folder).superseded():
        print(path)


def _print_publication_summary(publication: Publication) -> None:
    print(f"Published {', '.join(publication.names)} in {publication.folder}")
    if REJECTED_FILES in publication.names:
        print(f"Skipped files: {publication.read(REJECTED_FILES).count()}")
