"""Retention for packs and for the landing area, which is partitioned by load date.

The library only deletes directories created by the current run. It enforces retention on a
`LandingArea`; for other landing areas and for packs, it only reports the expired directories.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

from devpulse.functions.dates import day_start, utc_day
from devpulse.functions.file_names import daily_file_name, pack_name
from devpulse.sources.packs import PackStore
from devpulse.sources.schemas import (
    CREATE_EVENT,
    DAY,
    SOURCE_EVENT_SCHEMA,
    build_schema,
)
from devpulse.sources.tables import Table
from devpulse.sources.workspace import Workspace

RETENTION_DAYS = 30


def get_landing_table(spark: SparkSession, path: str) -> Table:
    """Return the landing table at `path`, partitioned by `landing_date`."""
    schema = build_schema(SOURCE_EVENT_SCHEMA, landing_date=DAY)
    return Table(
        spark, path, schema, ("landing_date",), "Source rows by the day of their load."
    )


def find_expired_days(
    landing_table: Table, as_of: date, retention_days: int = RETENTION_DAYS
) -> list[date]:
    """Return the dates of landing partitions that are at least `retention_days` old."""
    cutoff_date = _last_expired_day(as_of, retention_days)
    return sorted(
        day for (day,) in landing_table.partitions() if day and day <= cutoff_date
    )


def find_expired_packs(
    store: PackStore, as_of: date, retention_days: int = RETENTION_DAYS
) -> list[str]:
    """Return paths of packs last written at least `retention_days` ago, regardless of file date."""
    files_by_pack = store.table.files().groupBy(*store.table.partition_by)
    last_written_df = files_by_pack.agg(utc_day(F.max("written_at")).alias("day"))
    expired_df = last_written_df.filter(
        col("day") <= _last_expired_day(as_of, retention_days)
    ).drop("day")
    return sorted(store.table.folder(tuple(pack)) for pack in expired_df.collect())


def review_retention(
    landing_path: str,
    objects_df: DataFrame,
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Report when each existing landing partition and listed object expires. Read-only.

    Returns kind, name, due_at, is_due and, for packs, `day_loaded`: whether the landing area has an
    event matching the pack's date and type, if any. An expired, unloaded pack is about to be lost.
    """
    retention_period = as_of.date() - _last_expired_day(as_of.date(), retention_days)
    landing_table = get_landing_table(objects_df.sparkSession, landing_path)
    landing_date = col("landing_date")
    folders_df = landing_table.files().select(
        lit("folder"), landing_date.cast("string"), day_start(landing_date)
    )
    events_by_day = landing_table.read().groupBy(utc_day("created_at").alias("day"))
    loaded_days_df = events_by_day.agg(
        bool_or(col("type") == CREATE_EVENT).alias("has_creates")
    )

    object_name = col("object_name")
    day = col("day")
    date_digits = regexp_extract(replace(object_name, lit("-")), "[0-9]{8}", 0)
    object_date = regexp_replace(date_digits, "(....)(..)(..)", "$1-$2-$3").try_cast(
        "date"
    )
    day_loaded = (
        when(col("size_bytes") <= 0, None)
        .when(object_name == daily_file_name(day), col("has_events").isNotNull())
        .when(
            object_name == pack_name(lit(CREATE_EVENT), day),
            col("has_creates").eqNullSafe(True),
        )
    )
    inventory_df = (
        objects_df.withColumn("day", object_date)
        .join(loaded_days_df.withColumn("has_events", lit(True)), "day", "left")
        .select(lit("object"), object_name, "uploaded_at", day_loaded)
        .union(folders_df.dropna().distinct().withColumn("day_loaded", lit(None)))
        .toDF("kind", "name", "stored_at", "day_loaded")
    )
    due_at = timestamp_micros(
        unix_micros("stored_at") + retention_period // timedelta(microseconds=1)
    )
    return inventory_df.select(
        "kind",
        "name",
        due_at.alias("due_at"),
        (due_at <= as_of).alias("is_due"),
        "day_loaded",
    )


class LandingArea:
    """A landing area in a new directory under `parent`, which defaults to the shared directory."""

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self._folder = Workspace(spark, "landing_area", parent)
        self.table = get_landing_table(spark, self._folder.path)

    def add(self, source_df: DataFrame) -> int:
        """Append source rows, partitioned by the UTC date of `loaded_at`."""
        return self.table.append(
            source_df.withColumn("landing_date", utc_day("loaded_at"))
        )

    def expire(self, as_of: date, retention_days: int = RETENTION_DAYS) -> list[date]:
        """Delete expired partitions and return their dates. No other files are opened."""
        expired_days = find_expired_days(self.table, as_of, retention_days)
        for day in expired_days:
            self._folder.remove(f"landing_date={day}")
        return expired_days


def _last_expired_day(as_of: date, retention_days: int) -> date:
    if retention_days < 1:
        raise ValueError("Retention must keep at least one day")
    return as_of - timedelta(days=retention_days)
