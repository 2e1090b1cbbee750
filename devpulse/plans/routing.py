"""Route validated lines to per-type outputs, daily packs or the quarantine table."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame

from devpulse.functions.file_names import extract_file_day, extract_file_hour
from devpulse.operators.events import validate_event_types, filter_by_event_types
from devpulse.operators.lines import (
    parse_and_validate_lines,
    filter_invalid_lines,
    require_valid,
    filter_valid_lines,
    parse_valid_lines_of_types,
    clear_valid_raw_lines,
)
from devpulse.sources.packs import PackStore
from devpulse.sources.tables import Table
from devpulse.sources.workspace import cached

# Compression codec for each output mode. Unwritten outputs remain lazy DataFrames.
OUTPUT_MODES = {"plain": "none", "gzip": "gzip", "unwritten": None}


def split_by_type(
    lines_df: DataFrame,
    event_types: Iterable[str],
    output_mode: str,
    path: str | None = None,
) -> dict[str, DataFrame]:
    """Split each hourly file's valid lines into one output per selected event type.

    Returns each type's lines (raw_line, type, file_date, file_hour), read back from `path` unless
    the mode is `unwritten`. Every hourly file gets an output for each type, even if it is empty.
    """
    selected_types = validate_event_types(event_types)
    if output_mode not in OUTPUT_MODES:
        raise ValueError(
            f"Unknown output mode {output_mode!r}; choose from {', '.join(OUTPUT_MODES)}"
        )
    compression = OUTPUT_MODES[output_mode]
    if compression and not path:
        raise ValueError(f"Output mode {output_mode!r} needs a path")

    file_hour = extract_file_hour("file_name").alias("file_hour")
    routed_df = parse_valid_lines_of_types(lines_df, selected_types).select(
        "raw_line", "type", "file_date", file_hour
    )
    if compression:
        hours = (
            lines_df.select("file_name")
            .distinct()
            .select(extract_file_day("file_name"), file_hour)
            .collect()
        )
        partitions = [
            (event_type, *day_and_hour)
            for event_type in selected_types
            for day_and_hour in hours
        ]
        store = PackStore.by_type_and_hour(lines_df.sparkSession, path, compression)
        store.write(routed_df, partitions)
        routed_df = store.read(partitions)
    return {
        event_type: filter_by_event_types(routed_df, event_type)
        for event_type in selected_types
    }


def pack_days(
    lines_df: DataFrame, days: Sequence[date], event_types: Iterable[str], path: str
) -> PackStore:
    """Write valid lines for the given file dates as one gzip pack per event type and day.

    Lines are stored verbatim, so no fields are lost. Packs for other days are left untouched.
    """
    selected_types = validate_event_types(event_types)
    filtered_df = lines_df.filter(extract_file_day("file_name").isin(list(days)))
    store = PackStore.by_type_and_day(lines_df.sparkSession, path)
    store.write(
        parse_valid_lines_of_types(filtered_df, selected_types),
        product(selected_types, days),
    )
    return store


def separate_bad_lines(
    lines_df: DataFrame,
    events_table: Table,
    quarantine_table: Table,
    strict: bool = False,
) -> None:
    """Overwrite the events table with valid events and the quarantine table with invalid lines.

    In strict mode an invalid line fails the job before anything is written.
    """
    parsed_df = parse_and_validate_lines(
        lines_df, with_payload="payload" in events_table.schema.names
    )
    with cached(clear_valid_raw_lines(parsed_df)) as cached_df:
        if strict:
            require_valid(cached_df)
        quarantine_table.overwrite(filter_invalid_lines(cached_df))
        events_table.overwrite(filter_valid_lines(cached_df))
