"""Gap detection and catch-up planning for raw storage and the source table over a date range."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from devpulse.functions.columns import zero_if_null
from devpulse.functions.dates import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    utc_midnight,
    time_slot,
)
from devpulse.functions.file_names import hour_file_name, hourly_output_name, pack_name
from devpulse.operators.calendars import build_calendar
from devpulse.operators.events import filter_by_event_types, filter_by_date_range
from devpulse.plans.retention import RETENTION_DAYS
from devpulse.sources.schemas import CREATE_EVENT


def list_expected_hour_files(
    spark: SparkSession,
    start_date: date,
    end_date: date,
    event_type: str = CREATE_EVENT,
) -> DataFrame:
    """List every hour in a date range with its source, filtered and packed file names."""
    days = build_calendar(spark, start_date, end_date, "file_date")
    hours = days.withColumn("file_hour", explode(lit(list(range(HOURS_PER_DAY)))))
    return hours.withColumns(
        {
            "source_name": hour_file_name("file_date", "file_hour"),
            "filtered_name": hourly_output_name(
                lit(event_type), "file_date", "file_hour"
            ),
            "packed_name": pack_name(lit(event_type), "file_date"),
        }
    )


def build_hour_manifest(
    downloads: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Label each expected hourly file `present`, `empty` or `missing` based on its latest download."""
    download_stats = downloads.groupBy(col("file_name").alias("source_name")).agg(
        count_distinct("fetched_at").alias("n_fetches"),
        F.max(struct("fetched_at", "size_bytes"))["size_bytes"].alias("size_bytes"),
    )
    size = col("size_bytes")
    state = when(size.isNull(), "missing").when(size > 0, "present").otherwise("empty")
    expected_files = list_expected_hour_files(
        downloads.sparkSession, start_date, end_date
    )
    return expected_files.join(download_stats, "source_name", "left").select(
        *expected_files.columns,
        zero_if_null("n_fetches").alias("n_fetches"),
        size,
        state.alias("state")
    )


def find_event_gaps(
    events: DataFrame, event_types: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Find each event type's gaps in a date range, merging consecutive hours with no events."""
    hour = time_slot("created_at", SECONDS_PER_HOUR).alias("hour")
    active_hours = (
        filter_by_event_types(
            filter_by_date_range(events, start_date, end_date), *event_types
        )
        .select("type", hour)
        .distinct()
    )

    # Add a sentinel hour just outside each end of the range to detect leading and trailing gaps.
    sentinel_times = [
        utc_midnight(start_date) - timedelta(hours=1),
        utc_midnight(end_date) + timedelta(days=1),
    ]
    types = events.sparkSession.range(1).select(
        explode(lit(list(event_types))).alias("type")
    )
    sentinels = types.withColumn("created_at", explode(lit(sentinel_times))).select(
        "type", hour
    )

    next_active_hour = lead("hour").over(Window.partitionBy("type").orderBy("hour"))
    gaps = active_hours.unionByName(sentinels).select(
        "type", (col("hour") + 1).alias("start"), next_active_hour.alias("end")
    )
    return gaps.filter(col("end") > col("start")).select(
        "type",
        timestamp_seconds(col("start") * SECONDS_PER_HOUR).alias("gap_start"),
        timestamp_seconds(col("end") * SECONDS_PER_HOUR).alias("gap_end"),
        (col("end") - col("start")).alias("n_hours"),
    )


def build_catch_up_plan(
    events: DataFrame,
    downloads: DataFrame,
    bucket_objects: DataFrame,
    start_date: date,
    end_date: date,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Determine the pipeline step to resume from to load each day's create events.

    The action is `none` if they are already in the source table, `load` if a non-empty, unexpired
    packed file exists, `pack` if all hourly files are downloaded, and `download` otherwise.
    """
    creates = filter_by_event_types(
        filter_by_date_range(events, start_date, end_date), CREATE_EVENT
    )
    loaded_counts = creates.groupBy(col("event_date").alias("run_date")).count()
    is_unexpired = col("uploaded_at") > utc_midnight(as_of) - timedelta(
        days=retention_days
    )
    packed_files = (
        bucket_objects.filter(is_unexpired & (col("size_bytes") > 0))
        .select("object_name")
        .distinct()
    )
    daily_status = (
        build_hour_manifest(downloads, start_date, end_date)
        .groupBy(col("file_date").alias("run_date"), "packed_name")
        .agg(count_if(col("state") == "present").cast("int").alias("hours_ready"))
        .join(loaded_counts, "run_date", "left")
        .join(packed_files, col("packed_name") == col("object_name"), "left")
    )
    action = (
        when(col("create_rows") > 0, "none")
        .when(col("pack_ready"), "load")
        .when(col("hours_ready") == HOURS_PER_DAY, "pack")
        .otherwise("download")
    )
    return daily_status.select(
        "run_date",
        zero_if_null("count").alias("create_rows"),
        col("object_name").isNotNull().alias("pack_ready"),
        "hours_ready",
    ).withColumn("action", action)
