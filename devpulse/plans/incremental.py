"""Incremental updates of day-partitioned tables based on a high-water mark.

The latest stored day may have been incomplete when it was written, and distinct counts are not
additive, so each run reprocesses that day. Earlier days are never read: their late-arriving rows
are only picked up by a run with an earlier `since` date, a full refresh, or
`repairs.recompute_late_days`.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from devpulse.operators.events import filter_by_date_range
from devpulse.operators.facts import daily_activity, daily_language_activity
from devpulse.sources import storage
from devpulse.sources.tables import Partition, Table

# Default high-water mark for a table with no dated rows.
MIN_HIGH_WATER_MARK = date(1900, 1, 1)

# Computes a table's rows from a start date onward, or all rows if the date is None.
RowsSince = Callable[[date | None], DataFrame]


def get_high_water_mark(table: Table) -> date:
    """Return the date of the latest non-empty partition, without scanning the whole table."""
    days = sorted((day for (day,) in table.partitions() if day), reverse=True)
    return next(
        (day for day in days if not table.read([(day,)]).isEmpty()), MIN_HIGH_WATER_MARK
    )


def get_incremental_start(
    table: Table, full_refresh: bool = False, since: date | None = None
) -> date | None:
    """Return the first day the next run should overwrite, or None for a full build.

    This is the latest stored day, or the start date of an unfinished run. Pass `since` to move it
    earlier and include backfilled days.
    """
    if full_refresh or not table.is_built():
        return None
    pending_mark = storage.read_metadata(
        table.spark, _pending_run_marker_path(table)
    ).get("mark")
    mark = (
        date.fromisoformat(pending_mark) if pending_mark else get_high_water_mark(table)
    )
    return min(mark, since or mark)


def overwrite_incremental(
    table: Table,
    compute_rows: RowsSince,
    full_refresh: bool = False,
    since: date | None = None,
) -> int:
    """Overwrite partitions from `get_incremental_start` onward, or build a new table in full.

    Partitions are committed one at a time, so an interrupted run can leave gaps. The start date is
    therefore saved to a marker file before writing and cleared only on success.
    """
    mark = get_incremental_start(table, full_refresh, since)
    if mark is None:
        return table.overwrite(compute_rows(None))
    storage.write_note(table.spark, _pending_run_marker_path(table), {"mark": mark})
    rows_written = table.replace_partitions(
        compute_rows(mark), _partitions_since(table, mark)
    )
    storage.write_note(table.spark, _pending_run_marker_path(table), {})
    return rows_written


def append_incremental(table: Table, compute_rows: RowsSince) -> int:
    """Append rows from the high-water mark onward. Like a keyless merge, this duplicates that day."""
    return table.append(
        compute_rows(get_high_water_mark(table) if table.is_built() else None)
    )


def update_event_model(
    table: Table,
    events: DataFrame,
    full_refresh: bool = False,
    since: date | None = None,
) -> int:
    """Incrementally update the event table from flattened source events."""
    return overwrite_incremental(
        table, lambda mark: filter_by_date_range(events, mark), full_refresh, since
    )


def update_activity_fact(
    table: Table,
    events: DataFrame | Table,
    full_refresh: bool = False,
    since: date | None = None,
) -> int:
    """Incrementally update the daily activity fact table."""

    def compute_rows(mark: date | None) -> DataFrame:
        return daily_activity(_events_since(events, mark))

    return overwrite_incremental(table, compute_rows, full_refresh, since)


def update_language_fact(
    table: Table,
    events: DataFrame | Table,
    languages: DataFrame,
    full_refresh: bool = False,
    since: date | None = None,
) -> int:
    """Incrementally update the daily language fact table. Earlier days are not restated."""

    def compute_rows(mark: date | None) -> DataFrame:
        return daily_language_activity(_events_since(events, mark), languages)

    return overwrite_incremental(table, compute_rows, full_refresh, since)


def _events_since(events: DataFrame | Table, mark: date | None) -> DataFrame:
    """Return events from `mark` onward. Table partitions are pruned before files are listed."""
    if isinstance(events, DataFrame):
        return filter_by_date_range(events, mark)
    return events.read(_partitions_since(events, mark) if mark else None)


def _partitions_since(table: Table, mark: date) -> list[Partition]:
    return [(day,) for (day,) in table.partitions() if day and day >= mark]


def _pending_run_marker_path(table: Table) -> str:
    return f"{table.path}/_unfinished.json"
