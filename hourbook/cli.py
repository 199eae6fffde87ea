"""Command-line interface. Schedulers can rely on exit status 0 meaning the results were saved."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from hourbook.catalog import find_queries
from hourbook.operators.collation import compare_under
from hourbook.plans import (
    catch_up,
    exchange,
    incremental,
    monthly,
    replay,
    team_refresh,
    weekly,
)
from hourbook.session import build_session
from hourbook.settings import DEFAULTS, Settings
from hourbook.sources import documents, jdbc, schemas
from hourbook.sources.state import with_saved_state
from hourbook.sources.store import Store
from hourbook.sources.tables import Tables
from hourbook.streaming import clients, entries, totals
from hourbook.streaming.runner import Feed

log = logging.getLogger(__name__)

JOBS = {
    "monthly": monthly.run_monthly,
    "weekly": weekly.run_weekly,
    "team-monthly": team_refresh.run_team_monthly,
    "team-weekly": team_refresh.run_team_weekly,
    "replay": replay.replay,
    "catch-up": catch_up.catch_up,
}
JOBS_REQUIRING_RAW_ENTRIES = ("replay", "catch-up")
STREAMS = {
    "landing": entries.landing_job,
    "plan-matching": entries.plan_matching_job,
    "progress": totals.progress_job,
    "averages": totals.averages_job,
    "alerts": totals.alerts_job,
    "registration": clients.registration_job,
    "mirror": clients.mirror_job,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourbook").setLevel(logging.INFO)
    try:
        options.action(options)
    except Exception:
        log.exception(
            "The command %s failed. What was saved before is unchanged.",
            options.command,
        )
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    input_parser = ArgumentParser(add_help=False)
    add = input_parser.add_argument
    add("--source", help="folder that holds the input tables, each as <name>.parquet")
    add(
        "--warehouse",
        type=Path,
        help="TOML file that says which tables to read over JDBC instead",
    )
    add("--documents", help="folder with one JSON file per team, below doc_id=<id>/")
    add(
        "--team",
        type=int,
        help="use only this doc_id's codes, and its document as the state",
    )
    add(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    add(
        "--months",
        type=int,
        default=DEFAULTS.months,
        help="months that an average covers",
    )
    add(
        "--scenario",
        default=DEFAULTS.scenario,
        help="label of the entries that record work done",
    )
    add(
        "--statuses",
        nargs="+",
        default=DEFAULTS.statuses,
        help="project statuses that count",
    )
    add("--history-start", type=date.fromisoformat, default=DEFAULTS.history_start)
    state_parser = ArgumentParser(add_help=False)
    state_parser.add_argument(
        "--state", required=True, help="location of the store to read and update"
    )

    parser = ArgumentParser(prog="hourbook")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable, *parents: ArgumentParser) -> Callable:
        summary = _docstring_summary(JOBS.get(name, action))
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    for name in JOBS:
        add = add_command(name, _run_job, input_parser, state_parser)
        add(
            "--collation",
            help="compare source text under this collation, such as UNICODE_CI_AI",
        )
        if name.startswith("team-"):
            add(
                "--in-place",
                action="store_true",
                help="write the documents back to --documents",
            )

    add = add_command("stream", _run_stream, input_parser, state_parser)
    add("name", choices=STREAMS)
    add("--feed", required=True, help="folder into which Parquet files are delivered")
    add("--files-per-batch", type=int, default=Feed.files_per_batch)
    add("--every", help="keep running at this interval, such as '1 minute'")

    add = add_command("merge-load", _merge_load, state_parser)
    add("number", type=int, help="the load's number; one that is already in is ignored")
    add("entries", help="Parquet table of the load's entries")
    add(
        "--scenario",
        default=DEFAULTS.scenario,
        help="label of the entries that record work done",
    )

    add = add_command("publish", _publish, state_parser)
    add("folder", help="folder for the files; earlier ones are replaced")

    add = add_command("query", _run_query, input_parser)
    add("name", choices=find_queries(), metavar="name")
    add("--state", help="location of a store whose registry and history to read")
    add("--location", help="location of the store for a query that saves tables")
    add(
        "--output",
        help="new folder for the result as Parquet; default: show the first rows",
    )

    add_command("list", _list_queries)
    return parser


def _run_job(options: Namespace) -> None:
    spark = build_session(f"hourbook {options.command}")
    tables = _tables(spark, options)
    if options.collation:
        tables = compare_under(tables, options.collation)
    elif options.warehouse and options.command not in JOBS_REQUIRING_RAW_ENTRIES:
        aggregated_entries = jdbc.summed_entries(
            spark, _load_warehouse(options), options.scenario
        )
        tables = tables.replacing(time_entries=aggregated_entries)
    job = JOBS[options.command]
    settings = _build_settings(options)
    store = Store(spark, options.state)
    if not getattr(options, "in_place", False):
        job(tables, settings, store)
    elif options.documents and options.team is None:
        team_refresh.refresh_in_place(job, tables, settings, options.documents, store)
    else:
        raise ValueError("--in-place needs --documents, and runs for all teams")


def _run_stream(options: Namespace) -> None:
    """Start or resume a streaming job."""
    spark = build_session(f"hourbook {options.name}")
    job = _call_with_supported_args(
        STREAMS[options.name],
        feed=Feed(options.feed, options.files_per_batch),
        store=Store(spark, options.state),
        tables=_tables(spark, options),
        settings=_build_settings(options),
    )
    job.start(options.every).awaitTermination()


def _merge_load(options: Namespace) -> None:
    """Merge an incremental load of entries into the monthly totals per project."""
    spark = build_session("hourbook merge-load")
    new_entries = spark.read.schema(schemas.TIME_ENTRIES).parquet(options.entries)
    incremental.merge_load(
        Store(spark, options.state), options.number, new_entries, options.scenario
    )


def _publish(options: Namespace) -> None:
    """Write the saved team documents as one JSON file each."""
    store = Store(build_session("hourbook publish"), options.state)
    if not store.has(documents.DOCUMENTS):
        raise LookupError(f"no documents were saved to {store.location}")
    documents.write_document_files(store.read(documents.DOCUMENTS), options.folder)


def _run_query(options: Namespace) -> None:
    """Run one query, and show or write its result."""
    spark = build_session(f"hourbook {options.name}")
    tables = _tables(spark, options)
    if options.state:
        tables = with_saved_state(tables, Store(spark, options.state))
    result = _call_with_supported_args(
        find_queries()[options.name],
        spark=spark,
        source=tables,
        settings=_build_settings(options),
        location=options.location,
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_queries(_: Namespace) -> None:
    """List the available queries."""
    for name, query in find_queries().items():
        print(f"{name:28} {_docstring_summary(query)}")


def _build_settings(options: Namespace) -> Settings:
    statuses = tuple(options.statuses)
    return Settings(
        options.run_date,
        options.scenario,
        statuses,
        options.months,
        options.history_start,
    )


def _load_warehouse(options: Namespace) -> jdbc.Warehouse:
    return jdbc.Warehouse.from_toml(options.warehouse.read_text(encoding="utf-8"))


def _tables(spark: SparkSession, options: Namespace) -> Tables:
    tables = Tables(spark, options.source)
    if options.warehouse:
        tables = jdbc.warehouse_tables(spark, _load_warehouse(options), options.source)
    if options.documents:
        state_documents = documents.read_document_files(spark, options.documents)
        tables = tables.replacing(state_documents=state_documents)
    return (
        tables if options.team is None else exchange.team_tables(tables, options.team)
    )


def _call_with_supported_args[Result](
    func: Callable[..., Result], **kwargs: object
) -> Result:
    """Call `func` with only the keyword arguments declared in its signature."""
    parameters = inspect.signature(func).parameters
    return func(**{name: value for name, value in kwargs.items() if name in parameters})


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
