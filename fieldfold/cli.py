"""Command-line interface for ``python -m fieldfold`` and ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import operator
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from fieldfold.catalog import discover_jobs
from fieldfold.functions.predicates import (
    SessionFilter,
    equals,
    equals_number,
    exists,
    require_filter,
    time_between,
)
from fieldfold.operators.counts import DEFAULT_VALUE_LIMIT
from fieldfold.operators.selection import DEFAULT_SESSION_LIMIT
from fieldfold.plans.exports import (
    export_full_sessions,
    export_sessions,
    export_value_counts,
    export_wide_tables,
)
from fieldfold.plans.json_folders import load_json_folder
from fieldfold.plans.live import RemoteDatabase
from fieldfold.session import build_session
from fieldfold.sinks.files import write_table
from fieldfold.sources.tables import read_fields


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_session_filter(options: argparse.Namespace) -> SessionFilter:
    """Build a session filter from the CLI options.

    Conditions within a branch are combined with AND (OR with ``--any``), and ``--or`` starts a new branch.
    The time range applies to all branches.
    """
    builders = {
        "equals": lambda key, text: equals(key, text, options.ignore_case),
        "number": lambda key, number: equals_number(key, int(number)),
        "exists": exists,
    }
    branches = [
        reduce(
            operator.or_ if options.any else operator.and_,
            [builders[kind](*args) for kind, *args in branch],
        )
        for is_branch, branch in groupby(options.conditions, bool)
        if is_branch
    ]
    filters = [reduce(operator.or_, branches)] if branches else []
    if options.since or options.until:
        filters.append(time_between(options.since, options.until))
    return require_filter(reduce(operator.and_, filters) if filters else None)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    job_kwargs = {name: _parse_json_or_text(value) for name, value in options.set}
    if options.output:
        job_kwargs["output_dir"] = options.output
    if options.live:
        job_kwargs["transport"] = RemoteDatabase.from_session(spark).transport
    if unknown_args := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.job} takes no {', '.join(sorted(unknown_args))}")
    result_df = job(spark, options.data, **job_kwargs)
    return write_table(result_df, options.result) if options.result else result_df


def _run_export_values(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.remote is not None:
        database = RemoteDatabase.from_session(spark)
        return database.export_value_counts(
            options.remote, options.keys, options.size, path=options.output
        )
    fields = read_fields(spark, options.data)
    return export_value_counts(
        fields,
        _build_session_filter(options),
        options.keys,
        options.size,
        path=options.output,
    )


def _run_export_sessions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    export_kwargs = {"path": options.output, "with_ids": not options.bare}
    if options.remote is not None:
        return RemoteDatabase.from_session(spark).export_sessions(
            options.remote, options.limit, **export_kwargs
        )
    return export_sessions(
        read_fields(spark, options.data),
        options.keys,
        _build_session_filter(options),
        options.limit,
        **export_kwargs,
    )


def _run_export_full(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.remote is not None:
        return RemoteDatabase.from_session(spark).full_sessions(
            options.remote, options.output
        )
    return export_full_sessions(
        read_fields(spark, options.data),
        _build_session_filter(options),
        path=options.output,
    )


def _run_export_wide(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.remote is not None:
        raise ValueError("wide tables are made from stored data; pass --data")
    return export_wide_tables(
        read_fields(spark, options.data),
        _build_session_filter(options),
        path=options.output,
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return load_json_folder(spark, options.source, options.output, options.bodies)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fieldfold", description="Spark jobs for hunting in session metadata."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=None)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the stored tables")
    run_parser.add_argument("--output", help="folder for what the job itself writes")
    run_parser.add_argument(
        "--result", help="path at which to store the returned rows as Parquet"
    )
    run_parser.add_argument(
        "--live",
        action="store_true",
        help="fetch from the remote database, not from saved answers",
    )
    run_parser.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_parse_key_value,
        action="append",
        default=[],
        help="another argument",
    )
    run_parser.set_defaults(command=_run_job)

    load_parser = subparsers.add_parser(
        "load", help="load the new and changed JSON files of a folder"
    )
    load_parser.add_argument("source", help="folder of JSON-lines files")
    load_parser.add_argument(
        "--bodies", action="store_true", help="each file is one saved answer instead"
    )
    load_parser.add_argument(
        "--output",
        required=True,
        help="folder of the long table; keep it from run to run",
    )
    load_parser.set_defaults(command=_run_load)

    query_parser = argparse.ArgumentParser(add_help=False)
    source_group = query_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="ask the stored tables in this folder")
    source_group.add_argument(
        "--remote", metavar="TEXT", help="ask the remote database, in its own language"
    )
    query_parser.add_argument("--output", required=True, help="path of the export")
    filter_group = query_parser.add_argument_group("conditions on stored sessions")
    filter_kwargs = {"dest": "conditions", "action": "append", "default": []}
    filter_group.add_argument(
        "--equals",
        metavar="KEY=TEXT",
        type=lambda text: ("equals", *_parse_key_value(text)),
        **filter_kwargs,
    )
    filter_group.add_argument(
        "--number",
        metavar="KEY=N",
        type=lambda text: ("number", *_parse_key_value(text)),
        **filter_kwargs,
    )
    filter_group.add_argument(
        "--exists", metavar="KEY", type=lambda key: ("exists", key), **filter_kwargs
    )
    filter_group.add_argument(
        "--or",
        dest="conditions",
        action="append_const",
        const=(),
        help="start another branch",
    )
    filter_group.add_argument(
        "--any", action="store_true", help="one of the above is enough"
    )
    filter_group.add_argument("--ignore-case", action="store_true")
    filter_group.add_argument(
        "--since", metavar="TIME", help="such as '2020-jan-01 00:00:00', in UTC"
    )
    filter_group.add_argument("--until", metavar="TIME")

    values_parser = subparsers.add_parser(
        "values", parents=[query_parser], help="count the values of keys"
    )
    values_parser.add_argument("--keys", nargs="+", required=True)
    values_parser.add_argument("--size", type=int, default=DEFAULT_VALUE_LIMIT)
    values_parser.set_defaults(command=_run_export_values)

    sessions_parser = subparsers.add_parser(
        "sessions", parents=[query_parser], help="export some keys of matching sessions"
    )
    sessions_parser.add_argument("--keys", nargs="+")
    sessions_parser.add_argument("--limit", type=int, default=DEFAULT_SESSION_LIMIT)
    sessions_parser.add_argument(
        "--bare", action="store_true", help="leave out session_id and position"
    )
    sessions_parser.set_defaults(command=_run_export_sessions)

    subparsers.add_parser(
        "full", parents=[query_parser], help="export matching sessions in full"
    ).set_defaults(command=_run_export_full)
    subparsers.add_parser(
        "wide", parents=[query_parser], help="pivot matching sessions by key"
    ).set_defaults(command=_run_export_wide)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        options.command(build_session(), options).show(truncate=60)
    except ValueError as exc:
        parser.error(str(exc))
