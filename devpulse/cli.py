"""Ingest hourly files, build models, run streaming jobs and print reports.

Every command is safe to rerun. The exit status is 1 if a data error failed all or part of a job,
so that a scheduler can raise an alert or retry.
"""

import logging
from argparse import ArgumentParser, Namespace as Options
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from devpulse.catalogue import QUERIES, get_query_description
from devpulse.errors import DataError
from devpulse.functions.dates import date_range
from devpulse.operators.events import flatten_events
from devpulse.operators.languages import unnest_languages
from devpulse.operators.uniqueness import UniquenessTest
from devpulse.plans import backfill, catch_up, compaction, landing, retention
from devpulse.plans.build import build_models
from devpulse.plans.daily_run import land_and_build
from devpulse.plans.downloads import ValidatedLanding
from devpulse.plans.landing import LandingPaths
from devpulse.plans.loading import (
    LOAD_MODES,
    load_packs,
    publish_source,
    get_source_table,
)
from devpulse.plans.models import Namespace
from devpulse.plans.payload_models import PayloadModels
from devpulse.plans.widening import EvolvingSource
from devpulse.session import get_or_create_session
from devpulse.sources.dataset import read_source
from devpulse.sources.hour_files import stream_hour_files
from devpulse.sources.packs import PackStore
from devpulse.sources.schemas import CREATE_EVENT
from devpulse.streaming.facts import LiveActivityFact, LiveLanguageFact
from devpulse.streaming.landing import StreamLanding
from devpulse.streaming.repositories import EarlyPushes, RepoState, TrendingRepos
from devpulse.streaming.running import StreamConfig, stream_events, await_queries
from devpulse.streaming.unique_events import EventDeduplicator

log = logging.getLogger(__name__)

_EVENT_STREAMS = {
    "unique-events": EventDeduplicator,
    "activity-fact": LiveActivityFact,
    "repo-state": RepoState,
    "trending-repos": TrendingRepos,
    "early-pushes": EarlyPushes,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("devpulse").setLevel(logging.INFO)
    try:
        options.run(spark or get_or_create_session(options.master), options)
    except DataError as error:
        log.error("%s", error)
        return 1
    return 0


def _land(spark: SparkSession, options: Options) -> None:
    """Filter the hourly files in a date range by event type, then pack and load the events."""
    days = _get_days(options)
    paths = _get_landing_paths(options)
    print(
        landing.land_days(
            spark, days, options.types, paths, options.strict, options.loaded_at
        )
    )
    _publish(spark, options)


def _land_all(spark: SparkSession, options: Options) -> None:
    """Merge each day's hourly files into a daily file and load all event types."""
    print(
        landing.land_days_unfiltered(
            spark, _get_days(options), _get_landing_paths(options), options.loaded_at
        )
    )
    _publish(spark, options)


def _load(spark: SparkSession, options: Options) -> None:
    """Load the stored packs for a date range. Hourly files are not required."""
    paths = _get_landing_paths(options)
    store = PackStore.by_type_and_day(spark, paths.packs)
    table = get_source_table(spark, paths.table)
    print(
        load_packs(
            store,
            _get_days(options),
            options.types,
            table,
            options.mode,
            options.loaded_at,
        )
    )
    _publish(spark, options)


def _load_all(spark: SparkSession, options: Options) -> None:
    """Load the stored, unfiltered daily files for a date range. Hourly files are not required."""
    print(
        landing.load_daily_files(
            spark, _get_days(options), _get_landing_paths(options), options.loaded_at
        )
    )
    _publish(spark, options)


def _land_checked(spark: SparkSession, options: Options) -> None:
    """Ingest the valid hourly files in a date range and list the corrupt ones."""
    job = ValidatedLanding(spark, options.archive, options.root)
    print(job.land_days(_get_days(options)), "rows landed")
    _report_failures(job.to_fetch_again(), "files must be fetched again")


def _land_fetched_again(spark: SparkSession, options: Options) -> None:
    """Ingest files that land-checked rejected but that now pass validation."""
    job = ValidatedLanding(spark, options.archive, options.root)
    print(job.land_fetched_again(), "rows landed")
    _report_failures(job.to_fetch_again(), "files must be fetched again")


def _land_wide(spark: SparkSession, options: Options) -> None:
    """Ingest all event types using a schema file, allowing additive schema evolution."""
    lines = landing.read_lines_for_days(spark, options.archive, _get_days(options))
    print(
        EvolvingSource(spark, options.root).load(lines, options.schema), "rows landed"
    )


def _catch_up(spark: SparkSession, options: Options) -> None:
    """Load a range's missing days from packs or hourly files, and list the days to download."""
    days = _get_days(options)
    listings = (
        read_source(spark, name) for name in (options.downloads, options.objects)
    )
    report = catch_up.catch_up(
        days[0],
        days[-1],
        _get_landing_paths(options),
        *listings,
        options.as_of,
        options.loaded_at,
    )
    _publish(spark, options)
    missing = report.filter(col("action") == catch_up.DOWNLOAD).select(
        "run_date", "action"
    )
    _report_failures(missing, "days need a download")


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill the missing days in a date range, loading each day atomically."""
    days = _get_days(options)
    results = backfill.backfill(
        spark,
        days[0],
        days[-1],
        options.types,
        _get_landing_paths(options),
        loaded_at=options.loaded_at,
    )
    _publish(spark, options)
    failed = results.filter(col("status") != backfill.LOADED).select(
        "file_date", "status"
    )
    _report_failures(failed, "days could not be loaded")


def _build(spark: SparkSession, options: Options) -> None:
    """Build or update the models and fact tables, and run their data tests."""
    results = build_models(
        options.events,
        options.languages,
        Namespace(spark, options.models, options.database),
        full_refresh=options.full_refresh,
        since=options.since,
        strict=options.strict,
        resume=options.resume,
    )
    print(*results, sep="\n")


def _build_payloads(spark: SparkSession, options: Options) -> None:
    """Parse the JSON payloads into one typed table per event type, plus a commits table."""
    PayloadModels(spark, options.models).build(
        flatten_events(read_source(spark, options.events))
    )


def _daily(spark: SparkSession, options: Options) -> None:
    """Ingest a date range and update the models and fact tables."""
    target = Namespace(spark, options.models, options.database)
    report, results = land_and_build(
        _get_days(options),
        _get_landing_paths(options),
        options.languages,
        target,
        options.types,
        options.since,
        options.loaded_at,
        options.source_name,
    )
    print(report, *results, sep="\n")


def _check_ids(spark: SparkSession, options: Options) -> None:
    """Fail if a table contains duplicate event ids."""
    UniquenessTest(read_source(spark, options.table)).require_pass()


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files of a source table."""
    print(
        compaction.compact(get_source_table(spark, options.table)),
        "partitions rewritten",
    )


def _compact_stream(spark: SparkSession, options: Options) -> None:
    """Compact the committed batches of a stopped landing stream into one partition per day."""
    job = StreamLanding(spark, options.root)
    config = StreamConfig(f"{options.root}/progress")
    print(job.compact(config), "days rewritten")


def _expired(spark: SparkSession, options: Options) -> None:
    """List pack or landing area directories that are past retention, without deleting them."""
    retention_args = options.as_of, options.keep_days
    if options.landing_area:
        table = retention.get_landing_table(spark, options.folder)
        folders = [
            table.folder((day,))
            for day in retention.find_expired_days(table, *retention_args)
        ]
    else:
        store_factory = (
            PackStore.by_day if options.unfiltered else PackStore.by_type_and_day
        )
        folders = retention.find_expired_packs(
            store_factory(spark, options.folder), *retention_args
        )
    for folder in folders:
        print(folder)


def _stream_landing(spark: SparkSession, options: Options) -> None:
    """Ingest hourly files as they arrive."""
    files = stream_hour_files(spark, options.inbox, options.files_per_batch)
    await_queries(
        StreamLanding(spark, options.root).start(
            files, options.types, _get_schedule(options)
        )
    )


def _stream_language_fact(spark: SparkSession, options: Options) -> None:
    """Update the daily language fact table from a stream of source rows."""
    languages = unnest_languages(read_source(spark, options.languages))
    events = stream_events(spark, options.inbox, options.files_per_batch)
    await_queries(
        LiveLanguageFact(spark, options.root, languages).start(
            events, _get_schedule(options)
        )
    )


def _stream(spark: SparkSession, options: Options) -> None:
    """Update a table from a stream of source rows."""
    events = stream_events(spark, options.inbox, options.files_per_batch)
    job = _EVENT_STREAMS[options.job](spark, options.root)
    if isinstance(job, EarlyPushes):
        job = replace(job, spread=options.spread)
    await_queries(job.start(events, _get_schedule(options)))


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query against a dataset directory."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _publish(spark: SparkSession, options: Options) -> None:
    table = get_source_table(spark, _get_landing_paths(options).table)
    if options.source_name and table.is_built():
        publish_source(table, options.source_name)


def _report_failures(failures: DataFrame, message: str) -> None:
    rows = sorted(failures.collect())
    for row in rows:
        print(*row)
    if rows:
        raise DataError(f"{len(rows)} {message}")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_days(options: Options) -> list[date]:
    return date_range(options.first, options.last or options.first)


def _get_landing_paths(options: Options) -> LandingPaths:
    return LandingPaths.under(options.root, options.archive)


def _get_schedule(options: Options) -> StreamConfig:
    return StreamConfig(
        f"{options.root}/progress", options.every, options.state_partitions
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="devpulse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *option_groups: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, archive=None)
        for add_group in option_groups:
            add_group(subparser.add_argument)
        return subparser.add_argument

    add = add_command("land", _land, _add_landing_options, _add_type_options)
    add(
        "--strict",
        action="store_true",
        help="fail on an invalid line, do not quarantine it",
    )
    add_command("land-all", _land_all, _add_landing_options)
    add_command("backfill", _backfill, _add_landing_options, _add_type_options)
    add = add_command("load", _load, _add_load_options, _add_type_options)
    add("--mode", choices=LOAD_MODES, default="replace", help="default: %(default)s")
    add_command("load-all", _load_all, _add_load_options)
    add = add_command("catch-up", _catch_up, _add_landing_options)
    add("--downloads", required=True, help="log of downloads: a path or a catalog name")
    add("--objects", required=True, help="listing of packs: a path or a catalog name")
    add(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        help="the day on which ages are judged",
    )
    add_command("land-checked", _land_checked, _add_day_options, _add_archive_options)
    add = add_command("land-fetched-again", _land_fetched_again, _add_archive_options)
    add("--root", required=True, help="the --root of land-checked")
    add = add_command("land-wide", _land_wide, _add_day_options, _add_archive_options)
    add(
        "--schema",
        required=True,
        help="file with the events' schema in Spark's JSON form",
    )

    add = add_command("build", _build, _add_model_options)
    add("--events", required=True, help="source table: a path or a catalog name")
    add("--full-refresh", action="store_true", help="rebuild every table whole")
    add("--strict", action="store_true", help="fail on repeated source ids")
    add(
        "--resume",
        action="store_true",
        help="run only what the last attempt left undone",
    )
    add_command(
        "daily", _daily, _add_landing_options, _add_type_options, _add_model_options
    )
    add = add_command("build-payloads", _build_payloads)
    add("--events", required=True, help="source table: a path or a catalog name")
    add("--models", required=True, help="folder for the typed tables")

    add_command("check-ids", _check_ids)("table", help="a path or a catalog name")
    add_command("compact", _compact)("table", help="path of the source table")
    add_command("compact-stream", _compact_stream)(
        "root", help="the --root of stream-landing"
    )
    add = add_command("expired", _expired)
    add("folder", help="folder of the packs")
    add(
        "--landing-area",
        action="store_true",
        help="it is a landing area, with a folder a day",
    )
    add(
        "--unfiltered", action="store_true", help="they are the daily files of land-all"
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        help="the day on which ages are judged",
    )
    add(
        "--keep-days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="default: %(default)s",
    )

    add_command(
        "stream-landing", _stream_landing, _add_stream_options, _add_type_options
    )
    add = add_command(
        "stream-language-fact", _stream_language_fact, _add_stream_options
    )
    add(
        "--languages", required=True, help="language snapshot: a path or a catalog name"
    )
    add = add_command("stream", _stream, _add_stream_options)
    add("job", choices=_EVENT_STREAMS)
    add(
        "--spread",
        type=int,
        default=EarlyPushes.spread,
        help="keys of a repository's pushes",
    )

    query_parser = subparsers.add_parser("query", help=_query.__doc__)
    query_parser.set_defaults(run=_query)
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query_fn in QUERIES.items():
        add = query_subparsers.add_parser(
            name, help=get_query_description(query_fn)
        ).add_argument
        add("--data", required=True, help="folder with the sources as <name>.parquet")
        add(
            "--output",
            help="new folder for the whole result; without it, some rows are shown",
        )
    return parser


def _add_day_options(add: Callable) -> None:
    add("first", type=date.fromisoformat, help="first file day, like 2020-06-07")
    add(
        "last",
        type=date.fromisoformat,
        nargs="?",
        help="last file day; default: the first",
    )
    add(
        "--root",
        required=True,
        help="folder for the packs, the quarantine and the source table",
    )


def _add_archive_options(add: Callable) -> None:
    add("--archive", required=True, help="folder of hour files")


def _add_load_options(add: Callable) -> None:
    _add_day_options(add)
    add(
        "--loaded-at",
        type=_parse_timestamp,
        help="UTC time with which to stamp the rows; default: now",
    )
    add(
        "--source-name",
        help="catalog name, like raw.events, under which to show the source table",
    )


def _add_landing_options(add: Callable) -> None:
    _add_load_options(add)
    _add_archive_options(add)


def _add_type_options(add: Callable) -> None:
    add(
        "--types",
        nargs="+",
        default=[CREATE_EVENT],
        help="types to keep; default: %(default)s",
    )


def _add_model_options(add: Callable) -> None:
    add(
        "--languages", required=True, help="language snapshot: a path or a catalog name"
    )
    add("--models", required=True, help="folder for the models and facts")
    add("--database", help="catalog database in which to register them")
    add(
        "--since",
        type=date.fromisoformat,
        help="also rebuild the days from this one on",
    )


def _add_stream_options(add: Callable) -> None:
    add("--inbox", required=True, help="folder in which the input files appear")
    add(
        "--root",
        required=True,
        help="folder for the job's tables and its saved progress",
    )
    add(
        "--every",
        help='keep running and look this often, like "5 minutes"; default: catch up',
    )
    add("--files-per-batch", type=int, help="most files to take in one batch")
    add(
        "--state-partitions",
        type=int,
        help="parts of the state, fixed at the first start",
    )
