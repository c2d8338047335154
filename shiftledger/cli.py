"""Run a labour-hours job, stream or query."""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics.lookup_checks import lookup_problems
from shiftledger.errors import InputError, WarehouseError
from shiftledger.plans import (
    corrections,
    daily_run,
    incremental,
    live,
    loading,
    modelling,
    publishing,
    rebuilding,
)
from shiftledger.plans.outputs import resolve_output_path, overwrite_table
from shiftledger.queries import analyses, audits, exports, files, models, reports, steps
from shiftledger.session import build_session
from shiftledger.sources.inputs import INPUT_NAMES, Inputs
from shiftledger.sources.warehouse import Warehouse
from shiftledger.storage.scratch import temporary_scratch
from shiftledger.storage.store import TableStore
from shiftledger.streaming.live_table import StreamJob


@dataclass(frozen=True)
class Job:
    """A batch job, its CLI options, and the output table for jobs that do not write their own result."""

    run: Callable[..., object]
    options: Sequence[str] = ()
    result_table: str | None = None


@dataclass(frozen=True)
class Stream:
    """A streaming job and the input tables it reads as streaming sources."""

    build: Callable[..., StreamJob]
    arriving: Sequence[str]


JOBS = {
    "backfill": Job(loading.backfill_history),
    "load-stations": Job(loading.load_station_workbooks),
    "rebuild": Job(rebuilding.rebuild_timecards, ["stored_history"]),
    "refresh": Job(loading.refresh_timecards, ["file_count"]),
    "quarantine": Job(loading.quarantine_exports),
    "archive-history": Job(loading.archive_history, ["run_date"]),
    "daily-report": Job(publishing.publish_daily_report, ["run_date"]),
    "budget-report": Job(publishing.publish_budget_report, ["run_date"]),
    "workgroup-report": Job(publishing.publish_workgroup_hours),
    "month-to-date": Job(publishing.export_month_to_date, ["run_date"]),
    "export-actuals": Job(
        publishing.export_daily_actuals, result_table="daily_actuals_totals"
    ),
    "daily-run": Job(daily_run.run_daily, ["run_date"]),
    "apply-corrections": Job(corrections.apply_corrections),
    "update-actuals": Job(incremental.update_actuals),
    "headcount": Job(modelling.estimate_headcount, result_table="headcount"),
    "shift-patterns": Job(
        modelling.find_shift_patterns, result_table="employee_shift_patterns"
    ),
    "overtime-risk": Job(
        modelling.score_overtime_risk, ["cutoff"], result_table="overtime_risk"
    ),
}

STREAMS = {
    "clean-exports": Stream(live.clean_exports, ["timecard_exports"]),
    "merged-timecards": Stream(live.merged_timecards, ["timecard_exports"]),
    "export-files": Stream(live.export_files, []),
    "daily-actuals": Stream(live.daily_actuals, ["timecard_history"]),
    "daily-departures": Stream(live.daily_departures, ["flight_history"]),
    "hours-per-departure": Stream(
        live.hours_per_departure, ["timecard_history", "flight_history"]
    ),
    "forecast-overruns": Stream(live.forecast_overruns, ["timecard_history"]),
    "work-sessions": Stream(live.work_sessions, ["timecard_history"]),
}

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (reports, steps, files, exports, audits, analyses, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")


def _named_location(text: str) -> tuple[str, str]:
    name, separator, location = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=LOCATION")
    return name, location


def _add_options(parser: argparse.ArgumentParser, options: Sequence[str]) -> None:
    if "run_date" in options:
        parser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="today if not given",
        )
    if "cutoff" in options:
        parser.add_argument(
            "--cutoff",
            type=date.fromisoformat,
            help="learn from the days before this one",
        )
    if "stored_history" in options:
        parser.add_argument(
            "--stored-history",
            action="store_true",
            help="use timecard_history, not the workbooks",
        )
    if "file_count" in options:
        parser.add_argument(
            "--file-count", type=int, help="how many of the latest exports to merge"
        )


def _get_selected_options(
    args: argparse.Namespace, options: Sequence[str]
) -> dict[str, object]:
    if "cutoff" in options and args.cutoff is None:
        raise InputError(
            "give --cutoff, the first day that the model must not learn from"
        )
    return {option: getattr(args, option) for option in options}


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    read_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    read_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    write_parser = argparse.ArgumentParser(add_help=False, parents=[read_parser])
    write_parser.add_argument(
        "--output", required=True, help="the folder under which outputs are written"
    )
    write_parser.add_argument(
        "--input",
        type=_named_location,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help=f"take one input from elsewhere: {', '.join(INPUT_NAMES)}",
    )
    write_parser.add_argument(
        "--strict-lookups", action="store_true", help="stop if a lookup repeats a key"
    )
    write_parser.add_argument(
        "--export-folder", help="the folder of CSV exports within the share"
    )
    batch_parser = argparse.ArgumentParser(add_help=False, parents=[write_parser])
    batch_parser.add_argument(
        "--workbook-folder",
        action="append",
        help="a folder of workbooks within the share",
    )
    batch_parser.add_argument(
        "--flight-table",
        metavar="SCHEMA.TABLE",
        help="fetch flights from the warehouse in WAREHOUSE_URL, as WAREHOUSE_USER with WAREHOUSE_PASSWORD",
    )
    batch_parser.add_argument(
        "--position-column",
        default="crew_position",
        help="that table's column of crew positions",
    )
    batch_parser.add_argument(
        "--split-column",
        default="crew_id",
        help="its whole-number column for dividing busy days",
    )

    parser = argparse.ArgumentParser(prog="shiftledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            parents=[batch_parser],
            help=_get_doc_summary(job.run),
            description=_get_doc_summary(job.run),
        )
        _add_options(job_parser, job.options)
        job_parser.set_defaults(run=_run_job)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[write_parser],
        help="Keep a table current as input files land.",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="e.g. '5 minutes'; without it, catch up and stop",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query", parents=[read_parser], help="Show or save the result of a query."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )
    _add_options(query_parser, ["run_date", "cutoff"])
    query_parser.set_defaults(run=_run_query)
    subparsers.add_parser("queries", help="List the queries.")

    unused_parser = subparsers.add_parser(
        "unused",
        parents=[session_parser],
        help="List the folders that a store no longer reads.",
    )
    unused_parser.add_argument(
        "store",
        help="the folder of a stream, a daily run, the corrected history or current actuals",
    )
    unused_parser.set_defaults(run=_list_unused)
    return parser


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    if "WAREHOUSE_URL" not in os.environ:
        raise InputError("set WAREHOUSE_URL to the JDBC address of the warehouse")
    schema, _, table = args.flight_table.rpartition(".")
    credentials = {
        key: value
        for key in ("user", "password")
        if (value := os.environ.get(f"WAREHOUSE_{key.upper()}"))
    }
    return Warehouse(
        os.environ["WAREHOUSE_URL"],
        schema,
        table,
        credentials,
        args.position_column,
        args.split_column,
    )


def _build_inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    inputs = Inputs(spark, args.data, dict(args.input))
    if args.export_folder:
        export_globs = [f"{args.export_folder.strip('/')}/*.csv"]
        inputs = replace(
            inputs, share_layout=replace(inputs.layout, export_paths=export_globs)
        )
    if args.strict_lookups:
        lookup_problems(inputs.lookups, strict=True)
    return inputs


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.command]
    inputs = _build_inputs(spark, args)
    if args.flight_table:
        inputs = replace(inputs, warehouse=_build_warehouse(args))
    if args.workbook_folder:
        inputs = replace(
            inputs,
            share_layout=replace(inputs.layout, workbook_folders=args.workbook_folder),
        )
    result = job.run(inputs, args.output, **_get_selected_options(args, job.options))
    if job.result_table:
        overwrite_table(
            result, resolve_output_path(inputs, args.output, job.result_table)
        )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream = STREAMS[args.name]
    inputs = _build_inputs(spark, args)
    sources = [inputs.arrivals(name, args.files_per_batch) for name in stream.arriving]
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    active_queries = stream.build(
        inputs, f"{args.output}/live-{args.name}", *sources
    ).start(**trigger)
    # Poll each query with a short timeout so that a failure in any of them is raised.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(5)
        ]


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    options = [
        option
        for option in ("run_date", "cutoff")
        if option in inspect.signature(query).parameters
    ]
    result = query(spark, args.data, **_get_selected_options(args, options))
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in TableStore(spark, args.store).unused_folders():
        print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Input and warehouse errors print a one-line message and return exit code 1."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:30}{_get_doc_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return 0
    spark = build_session(args.local)
    try:
        with temporary_scratch(spark):
            args.run(spark, args)
    except (InputError, WarehouseError) as error:
        print(f"shiftledger: {error}", file=sys.stderr)
        return 1
    return 0
