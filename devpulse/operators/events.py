"""Event flattening and filtering.

All downstream code expects *flat* events, as returned by `flatten_events`.
"""

import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from devpulse.functions import payloads
from devpulse.functions.columns import all_not_null, evaluate_once
from devpulse.functions.dates import utc_midnight, utc_day
from devpulse.sources.schemas import CREATE_EVENT, EVENT_SCHEMA, NESTED_FIELDS


def flatten_events(source: DataFrame) -> DataFrame:
    """Flatten the repo, org and actor structs into columns and add `event_date`, the UTC date.

    No rows are dropped or cleaned, and other columns pass through unchanged. If the source is
    partitioned by `event_date`, that column is reused to preserve partition pruning.
    """
    event_date = (
        col("event_date") if "event_date" in source.columns else utc_day("created_at")
    )
    extra_cols = [
        name
        for name in source.columns
        if name not in (*EVENT_SCHEMA.names, "event_date")
    ]
    flat_cols = [
        col(f"{parent}.{child}").alias(f"{parent}_{child}")
        for parent, children in NESTED_FIELDS.items()
        for child in children
    ]
    return source.select(
        "id",
        "created_at",
        "type",
        *flat_cols,
        event_date.alias("event_date"),
        *extra_cols,
    )


def nest_events(events: DataFrame) -> DataFrame:
    """Restore the nested source schema. A struct is null if all of its fields are null."""
    for parent, children in NESTED_FIELDS.items():
        flat_cols = [f"{parent}_{child}" for child in children]
        struct_col = struct(
            *(col(f"{parent}_{child}").alias(child) for child in children)
        )
        has_value = reduce(or_, map(all_not_null, flat_cols))
        events = events.withColumn(parent, when(has_value, struct_col)).drop(*flat_cols)
    return events


def validate_event_types(event_types: Iterable[str]) -> list[str]:
    """Deduplicate event types and check that they are identifiers, safe as directory names."""
    types = [] if isinstance(event_types, str) else list(dict.fromkeys(event_types))
    if not types or not all(
        re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII) for name in types
    ):
        raise ValueError(
            f"Expected a list of event types such as CreateEvent, got {event_types!r}"
        )
    return types


def filter_by_event_types(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events whose type exactly matches one of `event_types`."""
    return events.filter(col("type").isin(*event_types))


def filter_by_date_range(
    events: DataFrame, first: date | None, last: date | None = None
) -> DataFrame:
    """Keep events dated `first` to `last`, inclusive. None leaves that end unbounded.

    Each bound is applied to `event_date` to prune partitions and `created_at` to skip row groups.
    """
    event_date = col("event_date")
    created_at = col("created_at")
    if first:
        events = events.filter(
            (event_date >= first) & (created_at >= utc_midnight(first))
        )
    if last:
        events = events.filter(
            (event_date <= last) & (created_at < utc_midnight(last) + timedelta(days=1))
        )
    return events


def filter_loaded_before(events: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep events loaded before `cutoff`, or all events if it is None."""
    return events.filter(col("loaded_at") < cutoff) if cutoff else events


def filter_repo_creations(events: DataFrame) -> DataFrame:
    """Keep create events for repositories, excluding branches and tags."""
    create_events = filter_by_event_types(events, CREATE_EVENT).filter(
        all_not_null("created_at", "repo_id")
    )
    with_ref_type = create_events.withColumn(
        "ref_type", evaluate_once(payloads.ref_type("payload"))
    )
    return with_ref_type.filter(col("ref_type") == "repository").drop("ref_type")


def get_repo_creation_times(events: DataFrame) -> DataFrame:
    """Return the earliest creation time of each `repo_id` as `born_at`."""
    return (
        filter_repo_creations(events)
        .groupBy("repo_id")
        .agg(F.min("created_at").alias("born_at"))
    )


def collect_distinct_days(df: DataFrame, date_col: str) -> list[date | None]:
    """Collect distinct dates, sorted with null last. The date range bounds the result size."""
    days = (row[0] for row in df.select(date_col).distinct().collect())
    return sorted(days, key=lambda day: (day is None, day))


def filter_by_days(
    df: DataFrame, date_col: str, days: Sequence[date | None]
) -> DataFrame:
    """Keep rows whose date is in `days`, where None matches null dates."""
    in_days = col(date_col).isin([day for day in days if day])
    return df.filter(in_days | isnull(date_col) if None in days else in_days)
