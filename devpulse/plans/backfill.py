"""Strict, idempotent backfill of a date range. Each day is loaded in full or not at all."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if, when

from devpulse.functions.dates import HOURS_PER_DAY, date_range
from devpulse.operators.events import validate_event_types
from devpulse.operators.lines import parse_and_validate_lines
from devpulse.plans.landing import LandingPaths, pack_and_load, quarantine_lines
from devpulse.sources.hour_files import find_hour_files, read_hour_files
from devpulse.sources.ledger import Ledger
from devpulse.sources.schemas import DAY, INT, LONG, TEXT, build_schema
from devpulse.sources.workspace import cached

log = logging.getLogger(__name__)

LOADED = "loaded"
MISSING_HOURS = "missing_hours"
BAD_LINES = "bad_lines"
UNREADABLE = "unreadable"


@dataclass(frozen=True)
class DayOutcome:
    """Backfill result for one file date. An hour is present if its file has at least one line."""

    file_date: date
    hours_present: int | None
    invalid_lines: int | None
    status: str
    rows_loaded: int


def get_backfill_ledger(spark: SparkSession, paths: LandingPaths) -> Ledger:
    """Return the ledger of daily outcomes.

    It is stored in the table directory, so deleting the table also deletes the ledger.
    """
    schema = build_schema(
        file_date=DAY,
        hours_present=INT,
        invalid_lines=LONG,
        status=TEXT,
        rows_loaded=LONG,
    )
    return Ledger(spark, f"{paths.table}/_backfill/days", schema)


def backfill(
    spark: SparkSession,
    start: date,
    end: date,
    event_types: Iterable[str],
    paths: LandingPaths,
    days_per_step: int = 31,
    max_steps: int | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load pending days from `start` to `end` and return the outcomes for the whole range.

    A day is loaded only if all 24 hours are present and every line is valid. Failed days do not
    block others and are retried on the next run. Outcomes are checkpointed after each batch of
    `days_per_step` days, so a run that is killed, or stops after `max_steps`, loses at most one
    batch. Rerunning that batch overwrites its rows.
    """
    types = validate_event_types(event_types)
    if days_per_step < 1:
        raise ValueError("A step needs at least one day")
    ledger = get_backfill_ledger(spark, paths)
    loaded_days = (
        ledger.latest("file_date").filter(col("status") == LOADED).select("file_date")
    )
    pending_days = set(date_range(start, end)).difference(
        row.file_date for row in loaded_days.collect()
    )

    files_by_day = find_hour_files(spark, paths.hour_files, sorted(pending_days))
    ledger.add(
        _determine_day_outcome(day, 0, 0, 0)
        for day, files in files_by_day.items()
        if not files
    )
    days = [day for day, files in files_by_day.items() if files]
    for offset in range(0, len(days), days_per_step)[:max_steps]:
        batch = {
            day: files_by_day[day] for day in days[offset : offset + days_per_step]
        }
        log.info("Landing %s to %s", min(batch), max(batch))
        ledger.add(_land_readable_days(spark, batch, types, paths, loaded_at))
    return ledger.latest("file_date").filter(col("file_date").between(start, end))


def _land_readable_days(
    spark: SparkSession,
    files_by_day: Mapping[date, list[str]],
    event_types: Sequence[str],
    paths: LandingPaths,
    loaded_at: datetime | None,
) -> list[DayOutcome]:
    """Load a batch. If a gzip file is corrupt, retry day by day so only the affected day fails."""
    try:
        return _land_valid_days(spark, files_by_day, event_types, paths, loaded_at)
    except (PySparkException, Py4JJavaError) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
    if len(files_by_day) == 1:
        return [DayOutcome(day, None, None, UNREADABLE, 0) for day in files_by_day]
    return [
        outcome
        for day, files in files_by_day.items()
        for outcome in _land_readable_days(
            spark, {day: files}, event_types, paths, loaded_at
        )
    ]


def _land_valid_days(
    spark: SparkSession,
    files_by_day: Mapping[date, list[str]],
    event_types: Sequence[str],
    paths: LandingPaths,
    loaded_at: datetime | None,
) -> list[DayOutcome]:
    parsed_lines = parse_and_validate_lines(
        read_hour_files(spark, list(chain.from_iterable(files_by_day.values())))
    )
    is_invalid = col("reason").isNotNull()
    is_requested_type = col("type").isin(*event_types)
    # Keep lines of other event types, without their raw text, so their hour counts as present.
    raw_line = when(is_invalid | is_requested_type, col("raw_line")).alias("raw_line")
    with cached(
        parsed_lines.select("file_name", "file_date", "type", "reason", raw_line)
    ) as lines:
        daily_stats = lines.groupBy("file_date").agg(
            count_distinct("file_name"),
            count_if(is_invalid),
            count_if(is_requested_type),
        )
        counts_by_day = {day: counts for day, *counts in daily_stats.collect()}
        outcomes = [
            _determine_day_outcome(day, *counts_by_day.get(day, (0, 0, 0)))
            for day in files_by_day
        ]
        quarantine_lines(lines, list(files_by_day), paths)
        valid_days = [
            outcome.file_date for outcome in outcomes if outcome.status == LOADED
        ]
        if valid_days:
            lines_to_load = lines.filter(
                is_requested_type & col("file_date").isin(valid_days)
            )
            pack_and_load(lines_to_load, valid_days, event_types, paths, loaded_at)
    return outcomes


def _determine_day_outcome(
    day: date, hours_present: int, n_invalid_lines: int, n_matching_lines: int
) -> DayOutcome:
    if hours_present < HOURS_PER_DAY:
        return DayOutcome(day, hours_present, n_invalid_lines, MISSING_HOURS, 0)
    if n_invalid_lines:
        return DayOutcome(day, hours_present, n_invalid_lines, BAD_LINES, 0)
    return DayOutcome(day, hours_present, 0, LOADED, n_matching_lines)
