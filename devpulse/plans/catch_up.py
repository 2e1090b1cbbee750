"""Catch-up of a date range, resuming each day from the latest stage available in storage."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from devpulse.audits.storage_gaps import build_catch_up_plan
from devpulse.functions.columns import zero_if_null
from devpulse.operators.events import (
    flatten_events,
    filter_by_event_types,
    filter_by_date_range,
)
from devpulse.plans.landing import LandingPaths, land_days
from devpulse.plans.loading import (
    load_packs,
    get_partition_row_counts,
    get_source_table,
)
from devpulse.sources.packs import PackStore
from devpulse.sources.schemas import CREATE_EVENT
from devpulse.sources.workspace import materialize

LOAD, PACK, DOWNLOAD = "load", "pack", "download"


def catch_up(
    start: date,
    end: date,
    paths: LandingPaths,
    downloads: DataFrame,
    objects: DataFrame,
    as_of: date,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Plan and run a catch-up of days missing create events, based on two storage listings.

    Stored packs are loaded without their hourly files, and a missing pack fails the job before the
    table is modified. Days that still need downloading load nothing. Reruns add no rows.

    Returns each run_date with its action, the rows_loaded from its files, and its create event
    counts before and after the run.
    """
    spark = downloads.sparkSession
    table = get_source_table(spark, paths.table)
    plan = build_catch_up_plan(
        flatten_events(table.read()), downloads, objects, start, end, as_of
    )
    plan = materialize(plan)
    pending = plan.filter(col("action").isin(LOAD, PACK)).collect()
    days_to_load, days_to_pack = (
        [row.run_date for row in pending if row.action == action]
        for action in (LOAD, PACK)
    )
    if days_to_load:
        store = PackStore.by_type_and_day(spark, paths.packs)
        load_packs(store, days_to_load, [CREATE_EVENT], table, loaded_at=loaded_at)
    if days_to_pack:
        land_days(spark, days_to_pack, [CREATE_EVENT], paths, loaded_at=loaded_at)

    def count_by_date(date_col: str, df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(col(date_col).alias("run_date")).agg(
            count("*").alias(count_col)
        )

    loaded_days = {*days_to_load, *days_to_pack}
    loaded_events = table.read(
        partition
        for partition in get_partition_row_counts(table)
        if partition[1] in loaded_days
    )
    create_events = filter_by_event_types(
        filter_by_date_range(table.read(), start, end), CREATE_EVENT
    )
    return (
        plan.join(
            count_by_date("file_date", loaded_events, "rows_loaded"), "run_date", "left"
        )
        .join(
            count_by_date("event_date", create_events, "rows_after"), "run_date", "left"
        )
        .select(
            "run_date",
            "action",
            zero_if_null("rows_loaded").alias("rows_loaded"),
            col("create_rows").alias("rows_before"),
            zero_if_null("rows_after").alias("rows_after"),
        )
    )
