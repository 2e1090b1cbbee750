"""Daily ingestion: compact hourly files into daily packs and load them into the source table.

Each batch of up to a month is processed in the same few Spark jobs. Rerunning a day is idempotent.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from devpulse.errors import MissingInputError
from devpulse.functions.file_names import daily_file_name
from devpulse.operators.events import validate_event_types
from devpulse.operators.lines import (
    parse_and_validate_lines,
    filter_invalid_lines,
    require_valid,
    filter_valid_lines,
    clear_valid_raw_lines,
)
from devpulse.plans.loading import LoadReport, load_events, load_packs, get_source_table
from devpulse.sources.hour_files import find_hour_files, read_hour_files
from devpulse.sources.packs import PackStore
from devpulse.sources.schemas import BAD_LINE_SCHEMA, DAY, build_schema
from devpulse.sources.tables import Table
from devpulse.sources.workspace import cached

# Batch size in days. Limits how many parsed lines the executors cache at once.
DAYS_PER_STEP = 31


@dataclass(frozen=True)
class LandingPaths:
    """Ingestion input and output paths. Use the same event types for every load into a table."""

    hour_files: str
    packs: str
    quarantine: str
    table: str

    @classmethod
    def under(cls, root: str, hour_files: str) -> "LandingPaths":
        """Return the default layout, with all outputs under `root`."""
        return cls(
            hour_files, f"{root}/packs", f"{root}/bad_lines", f"{root}/source_events"
        )


def get_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of invalid lines, partitioned by file date."""
    schema = build_schema(BAD_LINE_SCHEMA, file_date=DAY)
    return Table(
        spark, path, schema, ("file_date",), "Lines that are not valid events, and why."
    )


def land_days(
    spark: SparkSession,
    days: Sequence[date],
    event_types: Iterable[str],
    paths: LandingPaths,
    strict: bool = False,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Filter the given days' hourly files by event type, pack by type and day, and load the packs.

    Missing hours are tolerated. Invalid lines are quarantined or, in strict mode, fail the run
    before anything is written.
    """
    selected_types = validate_event_types(event_types)
    files_by_day = _require_hour_files(spark, paths.hour_files, days)

    def parse_batch(batch: Sequence[date]) -> DataFrame:
        return filter_selected_or_invalid_lines(
            read_hour_files(spark, [f for d in batch for f in files_by_day[d]]),
            selected_types,
        )

    def load_batch(batch: Sequence[date]) -> LoadReport:
        with cached(parse_batch(batch)) as parsed_lines:
            quarantine_lines(parsed_lines, batch, paths)
            return pack_and_load(parsed_lines, batch, selected_types, paths, loaded_at)

    if strict:
        require_valid(parse_batch(list(files_by_day)))
    return _load_in_batches(days, load_batch)


def land_days_unfiltered(
    spark: SparkSession,
    days: Sequence[date],
    paths: LandingPaths,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Concatenate each day's raw hourly files into a daily file and load all event types."""
    store = PackStore.by_day(spark, paths.packs)
    lines = read_lines_for_days(spark, paths.hour_files, days)
    store.write(lines, [(day,) for day in days], from_hour_files=True)
    return load_daily_files(spark, days, paths, loaded_at)


def load_daily_files(
    spark: SparkSession,
    days: Sequence[date],
    paths: LandingPaths,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Load unfiltered daily files and quarantine invalid lines. Fails if a file is missing."""
    store = PackStore.by_day(spark, paths.packs)
    table = get_source_table(spark, paths.table)
    store.require((day,) for day in days)
    # Nearly all event dates match the file date, so only late-arriving events need a shuffle.
    is_on_time = col("event_date") == col("file_date")

    def load_batch(batch: Sequence[date]) -> LoadReport:
        lines = store.read((day,) for day in batch)
        with_file_name = lines.withColumn("file_name", daily_file_name("file_date"))
        with cached(
            clear_valid_raw_lines(
                parse_and_validate_lines(with_file_name, with_payload=True)
            )
        ) as parsed_lines:
            quarantine_lines(parsed_lines, batch, paths)
            return load_events(
                filter_valid_lines(parsed_lines),
                batch,
                table,
                "replace",
                loaded_at,
                is_on_time,
            )

    return _load_in_batches(days, load_batch)


def filter_selected_or_invalid_lines(
    lines: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Validate lines and drop valid events of unselected types, which are most of the input."""
    parsed_lines = parse_and_validate_lines(lines).select(
        "file_name", "file_date", "raw_line", "type", "reason"
    )
    return parsed_lines.filter(
        col("reason").isNotNull() | col("type").isin(*event_types)
    )


def quarantine_lines(
    parsed_lines: DataFrame, days: Sequence[date], paths: LandingPaths
) -> None:
    """Overwrite the quarantine partitions for the given file dates with their invalid lines."""
    table = get_quarantine_table(parsed_lines.sparkSession, paths.quarantine)
    table.replace_partitions(
        filter_invalid_lines(parsed_lines), [(day,) for day in days]
    )


def pack_and_load(
    parsed_lines: DataFrame,
    days: Sequence[date],
    event_types: Sequence[str],
    paths: LandingPaths,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Write valid lines from hourly files to daily packs, then load the packs."""
    spark = parsed_lines.sparkSession
    store = PackStore.by_type_and_day(spark, paths.packs)
    store.write(
        filter_valid_lines(parsed_lines),
        product(event_types, days),
        from_hour_files=True,
    )
    table = get_source_table(spark, paths.table)
    return load_packs(store, days, event_types, table, loaded_at=loaded_at)


def read_lines_for_days(
    spark: SparkSession, archive_dir: str, days: Sequence[date]
) -> DataFrame:
    """Read the given days' lines. Fails if a day has no files, as loading it would delete its rows."""
    files_by_day = _require_hour_files(spark, archive_dir, days)
    return read_hour_files(spark, list(chain.from_iterable(files_by_day.values())))


def _require_hour_files(
    spark: SparkSession, archive_dir: str, days: Sequence[date]
) -> dict[date, list[str]]:
    files_by_day = find_hour_files(spark, archive_dir, days)
    missing_days = [str(day) for day, files in files_by_day.items() if not files]
    if missing_days:
        raise MissingInputError(
            f"No hour files in {archive_dir} for {', '.join(missing_days)}"
        )
    return files_by_day


def _load_in_batches(
    days: Sequence[date], load_batch: Callable[[Sequence[date]], LoadReport]
) -> LoadReport:
    days = sorted(set(days))
    batches = [
        days[start : start + DAYS_PER_STEP]
        for start in range(0, len(days), DAYS_PER_STEP)
    ]
    reports = [load_batch(batch) for batch in batches or [[]]]
    return LoadReport(
        reports[0].mode,
        sum(report.rows_loaded for report in reports),
        reports[-1].table_rows,
        min((report.first_day for report in reports if report.first_day), default=None),
    )
