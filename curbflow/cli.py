"""Command-line interface: ``python -m curbflow``."""

from __future__ import annotations

import argparse
import inspect
import re
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbflow.catalog import JOBS, JobSpec, discover_queries
from curbflow.functions.clock import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from curbflow.functions.geo import Box
from curbflow.session import build_session
from curbflow.sources.feeds import FORMAT_OPTIONS, ReadLimit
from curbflow.sources.sinks import FolderSink, Sink, with_line_format, console_sink
from curbflow.sources.versioned import VersionedTable, read_table
from curbflow.streaming.depot import read_line_stream
from curbflow.streaming.pairing import read_pending_rows
from curbflow.streaming.replay import drain_backlog, replay
from curbflow.streaming.run import CHECKPOINT_INTERVAL, JobRun

_DURATION_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.action(build_session(arguments.cores), arguments)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"curbflow: {error}\n")


def duration(text: str) -> timedelta:
    """Parse a duration such as ``100ms``, ``20s``, ``15m``, ``2h`` or ``1d``."""
    if not (match := re.fullmatch(rf"([0-9]+)({'|'.join(_DURATION_UNITS)})", text)):
        raise ValueError(text)
    return int(match[1]) * _DURATION_UNITS[match[2]]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp such as ``2025-05-07T08:00:00Z``. The time zone defaults to UTC."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def box(text: str) -> Box:
    """Parse a bounding box in the form ``west,east,south,north``."""
    return Box(*map(float, text.split(",")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "curbflow", description="Analytics for a taxi fleet's ride and fare feeds."
    )
    parser.add_argument(
        "--cores", type=int, help="run on so many cores of this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    jobs = commands.add_parser("job", help="run a streaming job").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, spec in JOBS.items():
        _configure_job_parser(
            jobs.add_parser(name, **_help_from_docstring(spec.start)), spec
        )

    queries = commands.add_parser(
        "query", help="run a ready-made query"
    ).add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries().items():
        _configure_report_parser(
            queries.add_parser(name, **_help_from_docstring(query)),
            query,
            "the folder of <feed>.parquet tables",
        )

    _configure_report_parser(
        commands.add_parser("table", **_help_from_docstring(read_table)),
        read_table,
        "the table's folder",
    )
    _configure_report_parser(
        commands.add_parser("waiting", **_help_from_docstring(_list_unmatched_events)),
        _list_unmatched_events,
        "the pairing job's checkpoint",
    )

    up_to_date_parser = commands.add_parser(
        "up-to-date", **_help_from_docstring(_mark_input_up_to_date)
    )
    up_to_date_parser.add_argument("checkpoint", help="the job's checkpoint")
    up_to_date_parser.add_argument(
        "input", help="the input's option without its dashes, such as control"
    )
    up_to_date_parser.add_argument(
        "time", type=instant, help="a time like 2025-05-07T08:00:00Z"
    )
    up_to_date_parser.set_defaults(action=_mark_input_up_to_date)

    outdated_parser = commands.add_parser(
        "outdated", **_help_from_docstring(_list_obsolete_files)
    )
    outdated_parser.add_argument("folder", help="the table's folder")
    outdated_parser.set_defaults(action=_list_obsolete_files)
    return parser


def _mark_input_up_to_date(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Mark a job's idle input as complete up to the given arrival time."""
    run = JobRun(spark, arguments.checkpoint)
    if not run.checkpoint.has("declarations"):
        raise FileNotFoundError(
            f"no job that waits for its inputs has its checkpoint at {arguments.checkpoint}"
        )
    run.declare_up_to_date(arguments.input, arguments.time)


def _list_obsolete_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List obsolete files from earlier runs that are safe to delete from a table's directory."""
    for path in VersionedTable(spark, arguments.folder).outdated():
        print(path)


def _list_unmatched_events(spark: SparkSession, checkpoint: str) -> DataFrame:
    """List a pairing job's unmatched START events and fares."""
    return read_pending_rows(JobRun(spark, checkpoint))


def _help_from_docstring(function: Callable) -> dict[str, str]:
    text = inspect.getdoc(function).replace("``", "")
    return {"help": text.splitlines()[0], "description": text}


def _configure_report_parser(
    parser: argparse.ArgumentParser,
    report: Callable[[SparkSession, str], DataFrame],
    folder_help: str,
) -> None:
    def run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
        df = report(spark, arguments.folder)
        if arguments.output:
            df.write.options(**FORMAT_OPTIONS[arguments.format]).save(
                arguments.output, arguments.format
            )
        else:
            df.show(arguments.rows, truncate=False)

    parser.add_argument("folder", help=folder_help)
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new folder instead of printing it",
    )
    parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="the format to write",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")
    parser.set_defaults(action=run_report)


def _configure_job_parser(parser: argparse.ArgumentParser, spec: JobSpec) -> None:
    """Add a CLI option named after each job parameter, plus the common run options."""
    for name, parameter in _get_job_parameters(spec).items():
        option = f"--{name.replace('_', '-')}"
        if name.endswith("sink"):
            parser.add_argument(
                option,
                metavar="PATH",
                help="the folder to write to; by default rows are printed",
            )
        elif parameter.default is parameter.empty:
            help_text = (
                "the folder to write to"
                if name == "path"
                else "the file or landing folder to read"
            )
            parser.add_argument(option, metavar="PATH", required=True, help=help_text)
        else:
            parser.add_argument(
                option,
                default=parameter.default,
                **_infer_option_kwargs(parameter.default),
            )

    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--every",
        type=duration,
        default=CHECKPOINT_INTERVAL,
        help="keep running at this pace (10s)",
    )
    mode.add_argument(
        "--once",
        action="store_true",
        help="work off what has landed and stop; can be resumed",
    )
    mode.add_argument(
        "--final",
        action="store_true",
        help="like --once, and close all that is open: no more will land",
    )
    if all(spec.feeds):
        mode.add_argument(
            "--replay",
            action="store_true",
            help="feed stored input day by day, as it first arrived",
        )
    if all(spec.feeds) and len(spec.feeds) == 1:
        mode.add_argument(
            "--backlog",
            type=int,
            metavar="ROWS",
            help="feed stored input in order, so many at a time",
        )
    read_limit = parser.add_mutually_exclusive_group()
    read_limit.add_argument(
        "--batch-bytes",
        type=int,
        help="read about so many bytes of each input in a micro-batch",
    )
    read_limit.add_argument(
        "--batch-files",
        type=int,
        help="read so many files of each input in a micro-batch",
    )
    parser.add_argument(
        "--checkpoint",
        metavar="PATH",
        help="the folder to save progress in and resume from",
    )
    parser.add_argument("--source-format", choices=FORMAT_OPTIONS, default="parquet")
    if spec.table is None:
        parser.add_argument(
            "--sink-format", choices=[*FORMAT_OPTIONS, "text"], default="parquet"
        )
    parser.set_defaults(
        action=lambda spark, arguments: _run_job(spark, spec, arguments),
        replay=False,
        backlog=None,
    )


def _infer_option_kwargs(default: Any) -> dict[str, Any]:
    """Infer an option's ``add_argument`` keyword arguments from its default value."""
    match default:
        case bool():
            return {"action": "store_true"}
        case tuple():
            return {"nargs": "*"}
        case timedelta():
            name, unit = next(
                (name, unit)
                for name, unit in reversed(_DURATION_UNITS.items())
                if not default % unit
            )
            return {
                "type": duration,
                "help": f"a length like 20s or 2h; default: {default // unit}{name}",
            }
        case Box(west, east, south, north):
            return {
                "type": box,
                "help": f"default: --box={west},{east},{south},{north}",
            }
    return {"type": type(default), "help": f"default: {default}"}


def _get_job_parameters(spec: JobSpec) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(spec.start).parameters.items()
        if name != "run"
    }


def _run_job(spark: SparkSession, spec: JobSpec, arguments: argparse.Namespace) -> None:
    def build_sink(name: str, path: str | None) -> Sink:
        formatter = spec.line if name == "sink" else None
        if path is None:
            return with_line_format(
                console_sink(
                    "" if name == "sink" else f"{name.removesuffix('_sink')}> "
                ),
                formatter,
            )
        if spec.table:
            return spec.table(spark, path)
        folder_sink = FolderSink(spark, path, arguments.sink_format)
        return (
            with_line_format(folder_sink, formatter)
            if arguments.sink_format == "text"
            else folder_sink
        )

    job_args = [(name, getattr(arguments, name)) for name in _get_job_parameters(spec)]
    sources = [(feed, path) for feed, (_, path) in zip(spec.feeds, job_args)]
    options = {
        name: build_sink(name, value) if name.endswith("sink") else value
        for name, value in job_args[len(sources) :]
    }
    for feed, path in sources:
        if feed:
            feed.check(spark, path, arguments.source_format)

    tables = (feed.read(spark, path, arguments.source_format) for feed, path in sources)
    if arguments.replay:
        replay(spec.start, *tables, checkpoint=arguments.checkpoint, **options)
        return
    if arguments.backlog is not None:
        drain_backlog(
            spec.start,
            *tables,
            batch_rows=arguments.backlog,
            checkpoint=arguments.checkpoint,
            **options,
        )
        return
    limit = ReadLimit(arguments.batch_bytes, arguments.batch_files)
    streams = [
        (
            feed.follow(spark, path, arguments.source_format, limit)
            if feed
            else read_line_stream(spark, path, limit)
        )
        for feed, path in sources
    ]
    run = JobRun(
        spark,
        arguments.checkpoint,
        None if arguments.once or arguments.final else arguments.every,
    )

    def run_query() -> None:
        _await_termination(spec.start(*streams, run=run, **options))

    if arguments.final:
        run.end_input(run_query)
    else:
        run_query()


def _await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates. On SIGINT or SIGTERM, stop it and exit, preserving its checkpoint."""
    stop_event = threading.Event()
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_event.is_set():
                query.stop()
                raise SystemExit(0)
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
