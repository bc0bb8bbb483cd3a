"""The command line: ``python -m inkshelf --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from inkshelf import clock
from inkshelf.catalogue import Catalogue
from inkshelf.errors import InkshelfError
from inkshelf.jobs import audit, exchange, feeds, reporting, staging
from inkshelf.jobs.loading import LoadOptions
from inkshelf.jobs.refresh import BASE_TABLES, JOBS, LOADS_WITH_OPTIONS, Refresh
from inkshelf.plans.feeds import WATCHED_TAGS
from inkshelf.plans.resources import CHAPTERS, RESOURCES
from inkshelf.queries import named_queries
from inkshelf.session import build_session
from inkshelf.sources.database import Database, Profile
from inkshelf.sources.schemas import CORE_MANGA, REQUESTS, TABLES
from inkshelf.sources.sql_files import run_sql_file
from inkshelf.sources.table import WRITE_MODES
from inkshelf.sources.warehouse import Warehouse
from inkshelf.streaming.audit import count_requests, time_statements
from inkshelf.streaming.pages import (
    alert_chapters,
    land_chapters,
    refresh_core,
    stage_manga,
)

_STREAMS = {
    stream.name: stream
    for stream in (
        land_chapters(),
        stage_manga(),
        refresh_core(),
        alert_chapters(),
        count_requests(),
        time_statements(),
    )
}
_RESOURCES = {resource.name: resource for resource in RESOURCES}


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from a folder of exports, or from another warehouse, without copying."""
    origin = Warehouse(spark, args.origin)
    origin.check_exports()
    origin.branch(args.warehouse)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all scheduled jobs, or the named ones. A failed check of severity error fails the run."""
    options = LoadOptions(args.mode, args.start, max_records=args.max_records)
    per_load = {}
    if options != LoadOptions():
        if not args.load and len(args.jobs) != 1:
            raise ValueError(
                "say with --for which load the mode, start or cap is meant for"
            )
        per_load = {args.load or args.jobs[0]: options}
    refresh = Refresh(
        Warehouse(spark, args.warehouse), args.run_time, per_load, args.tags
    )
    results = refresh.run(args.jobs or JOBS)
    if "check" in results:
        reporting.fail_on_errors(results["check"])


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a staging table up to date with its raw table, or rebuild it in full."""
    build = staging.rebuild if args.full else staging.stage_incrementally
    build(Warehouse(spark, args.warehouse), _RESOURCES[args.resource], args.run_time)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the raw chapters that staging lacks or contradicts, such as late ones, and show them."""
    warehouse = Warehouse(spark, args.warehouse)
    staging.build_if_missing(warehouse, CHAPTERS)
    suspects = warehouse.read(CHAPTERS.raw)
    if args.pulled_since:
        suspects = suspects.filter(suspects["pulled_at"] >= args.pulled_since)
    _output_result(
        staging.repair_chapters(warehouse, suspects, args.run_time).rows, args
    )


def _notify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a feed by itself, optionally from an earlier checkpoint, and show its messages."""
    warehouse = Warehouse(spark, args.warehouse)
    for_chapters = args.feed == "chapters"
    if args.rewind_hours:
        name = feeds.CHAPTER_FEED if for_chapters else feeds.MANGA_FEED
        warehouse.checkpoints.rewind(name, timedelta(hours=args.rewind_hours))
    if for_chapters:
        _output_result(
            feeds.publish_chapter_notifications(warehouse, args.run_time).rows, args
        )
    else:
        _output_result(
            feeds.publish_manga_notifications(warehouse, args.run_time, args.tags).rows,
            args,
        )


def _render(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn both feeds' new messages into the JSON bodies that a chat webhook takes."""
    _output_result(feeds.render_documents(Warehouse(spark, args.warehouse)), args)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a delivery of request events to the audit table."""
    events = spark.read.schema(REQUESTS.schema).parquet(args.delivery)
    audit.append_requests(Warehouse(spark, args.warehouse), events)


def _logs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the database servers' finished log files to the statement log."""
    audit.append_log_files(Warehouse(spark, args.warehouse), args.files)


def _parse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the statement log as typed entries, which the statement queries read until it grows."""
    audit.parse_log(Warehouse(spark, args.warehouse))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a stream over the Parquet files that arrive in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    query = _STREAMS[args.name].start(
        warehouse, args.inbox, args.every, args.files_per_batch
    )
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query."""
    function = named_queries()[args.name]
    _, _, *accepted = inspect.signature(function).parameters.values()
    kinds = {parameter.name: parameter.annotation for parameter in accepted}
    if unknown := dict(args.param).keys() - kinds.keys():
        raise ValueError(
            f"{args.name} takes {', '.join(kinds) or 'nothing'}, not {unknown.pop()}"
        )
    values = {name: _convert_argument(text, kinds[name]) for name, text in args.param}
    _output_result(function(spark, args.warehouse, **values), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL file over the tables, with values for its :name markers."""
    catalogue = Catalogue(Warehouse(spark, args.warehouse))
    _output_result(
        run_sql_file(spark, args.file, catalogue.read, dict(args.param)), args
    )


def _pull(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace tables with those of a relational database; by default the raw ones."""
    database = Database(spark, Profile.load(args.profiles, args.profile))
    specs = [TABLES[name] for name in args.tables] or BASE_TABLES
    exchange.pull_tables(database, Warehouse(spark, args.warehouse), specs)


def _push(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert tables into a relational database; by default the reporting table."""
    database = Database(spark, Profile.load(args.profiles, args.profile))
    specs = [TABLES[name] for name in args.tables] or [CORE_MANGA]
    exchange.push_tables(
        Catalogue(Warehouse(spark, args.warehouse)), database, specs, args.mode
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table anew as one set of buckets, so that looking up a key opens a single folder."""
    Warehouse(spark, args.warehouse).table(TABLES[args.table]).rewrite()


def _output_result(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=60)


def _convert_argument(text: str, kind: type) -> object:
    if get_origin(kind) is UnionType:
        (kind,) = set(get_args(kind)) - {NoneType}
    if get_origin(kind) is Sequence:
        return [
            _convert_argument(part, *get_args(kind)) for part in text.split(",") if part
        ]
    return clock.parse_instant(text) if kind is datetime else kind(text)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="inkshelf", description="A manga catalogue warehouse."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the named queries.")

    def command(
        handler: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        about = handler.__doc__
        added = commands.add_parser(name, help=about, description=about, parents=shared)
        added.add_argument("warehouse", help="the warehouse's folder")
        added.set_defaults(handler=handler)
        return added

    timed, tagged, moded, shown, bound, connected = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    timed.add_argument(
        "--run-time", type=clock.parse_instant, default=clock.now(), help="default: now"
    )
    tagged.add_argument(
        "--tags", nargs="*", default=WATCHED_TAGS, help="what the manga feed watches"
    )
    moded.add_argument(
        "--mode", choices=WRITE_MODES, default="incremental", help="backfill replaces"
    )
    shown.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    shown.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )
    bound.add_argument(
        "--param", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    connected.add_argument(
        "--profiles", required=True, help="TOML file of connection profiles"
    )
    connected.add_argument(
        "--profile", required=True, help="the section of that file to use"
    )
    connected.add_argument(
        "--tables", nargs="+", choices=TABLES, default=[], metavar="TABLE"
    )

    command(_init).add_argument("--from", dest="origin", required=True)
    run = command(_run, timed, tagged, moded)
    run.add_argument("jobs", nargs="*", help=", ".join(JOBS))
    run.add_argument(
        "--start", type=clock.parse_start, help="load from here, not the checkpoint"
    )
    run.add_argument(
        "--max-records", type=int, help="load only this many, oldest first"
    )
    run.add_argument(
        "--for",
        dest="load",
        choices=LOADS_WITH_OPTIONS,
        help="the load that these options concern",
    )
    stage = command(_stage, timed)
    stage.add_argument("resource", choices=_RESOURCES)
    stage.add_argument("--full", action="store_true")
    repair = command(_repair, timed, shown)
    repair.add_argument(
        "--pulled-since",
        type=clock.parse_instant,
        help="leave rows pulled earlier unchecked",
    )
    notify = command(_notify, timed, tagged, shown)
    notify.add_argument("feed", choices=("chapters", "manga"))
    notify.add_argument("--rewind-hours", type=float)
    command(_render, shown)
    command(_audit).add_argument("delivery", help="Parquet file or folder")
    command(_logs).add_argument("files", help="text file, folder or pattern")
    command(_parse)
    stream = command(_stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("inbox")
    stream.add_argument(
        "--every", help="keep watching at an interval such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int, default=1_000)
    command(_query, bound, shown).add_argument(
        "name", choices=named_queries(), metavar="name"
    )
    command(_sql, bound, shown).add_argument("file")
    command(_pull, connected)
    command(_push, connected, moded)
    command(_compact).add_argument("table", choices=TABLES, metavar="table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in sorted(named_queries().items()):
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("inkshelf").setLevel(logging.INFO)
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (InkshelfError, FileNotFoundError, ValueError) as refusal:
        print(f"inkshelf: {refusal}", file=sys.stderr)
        return 1
    return 0
