"""The daily activity and language fact tables, updated from a stream of flattened events."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, hll_sketch_agg, hll_sketch_estimate, trunc
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions.columns import all_not_null
from devpulse.functions.dates import utc_day
from devpulse.operators.events import (
    collect_distinct_days,
    filter_by_event_types,
    filter_by_days,
)
from devpulse.operators.facts import daily_language_activity
from devpulse.sources import schemas
from devpulse.sources.schemas import CREATE_EVENT, DAY, LONG, TEXT, build_schema
from devpulse.sources.tables import Table
from devpulse.sources.workspace import cached
from devpulse.streaming.running import (
    MAX_LATENESS,
    StreamConfig,
    from_stream_time,
    is_on_time,
    drop_local_duplicates,
    with_daily_watermark,
)

# 2^14 HyperLogLog registers: 16 KB of state per day, and a standard error of 0.8%.
_LOG_REGISTERS = 14


@dataclass(frozen=True)
class LiveActivityFact:
    """Daily counts of distinct create events (exact) and active repositories (approximate).

    Rows that have no id or timestamp, or that fail `is_on_time`, are quarantined in `set_aside`.
    A day past the lateness limit therefore gets no updates and is evicted, keeping state bounded.
    """

    spark: SparkSession
    root: str
    lateness: timedelta = MAX_LATENESS

    @property
    def table(self) -> Table:
        path = f"{self.root}/daily_activity"
        return Table(self.spark, path, schemas.ACTIVITY_FACT_SCHEMA, ("report_date",))

    @property
    def set_aside(self) -> Table:
        schema = build_schema(schemas.FLAT_EVENT_SCHEMA, loaded_at=schemas.INSTANT)
        return Table(self.spark, f"{self.root}/set_aside_events", schema)

    def start(self, events: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        """Start the job on a stream of flattened events. Loads must arrive in order."""
        is_valid = all_not_null("id") & is_on_time(self.lateness)
        daily_totals = self._running_totals(events.filter(is_valid))
        return [
            config.each_batch("daily_activity", daily_totals, self.write_batch),
            config.append_to("set_aside", events.filter(~is_valid), self.set_aside),
        ]

    def write_batch(self, updated_totals: DataFrame, batch_id: int) -> None:
        """Overwrite the date partitions whose totals have changed."""
        self.table.replace_partitions(updated_totals)

    def _running_totals(self, events: DataFrame) -> DataFrame:
        creates = drop_local_duplicates(
            filter_by_event_types(events, CREATE_EVENT).select("event_date", "id")
        )
        distinct_creates = with_daily_watermark(creates, self.lateness).dropDuplicates()
        repo_activity = with_daily_watermark(
            events.select("event_date", "repo_id"), self.lateness
        )
        combined = repo_activity.unionByName(distinct_creates, allowMissingColumns=True)
        approx_repos = hll_sketch_estimate(hll_sketch_agg("repo_id", _LOG_REGISTERS))
        totals = combined.groupBy("day").agg(
            approx_repos.alias("active_repos_number"),
            count("id").alias("create_events_number"),
        )
        return totals.withColumn("report_date", utc_day(from_stream_time("day")))


@dataclass(frozen=True)
class LiveLanguageFact:
    """Exact daily language activity from create events, including arbitrarily late ones.

    With no lateness limit, each day's active repositories must be retained indefinitely. They go
    to a table rather than a state store, and each batch recomputes only its affected days from it.
    """

    spark: SparkSession
    root: str
    languages: DataFrame

    @property
    def table(self) -> Table:
        path = f"{self.root}/daily_language_activity"
        return Table(self.spark, path, schemas.LANGUAGE_FACT_SCHEMA, ("report_date",))

    @property
    def sightings(self) -> Table:
        schema = build_schema(
            event_date=DAY, repo_name=TEXT, repo_id=LONG, month_start=DAY
        )
        return Table(
            self.spark, f"{self.root}/repo_sightings", schema, ("month_start",)
        )

    def start(self, events: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        """Start the job on a stream of flattened events, which may arrive in any order."""
        columns = "event_date", "repo_name", "repo_id"
        repo_activity = (
            filter_by_event_types(events, CREATE_EVENT)
            .filter(all_not_null(*columns))
            .select(*columns)
        )
        return [config.each_batch("language_fact", repo_activity, self.write_batch)]

    def write_batch(self, repo_activity: DataFrame, batch_id: int) -> None:
        """Append new repository activity and recompute the affected days. Idempotent on replay."""
        with cached(repo_activity.distinct()) as batch:
            days = collect_distinct_days(batch, "event_date")
            month_partitions = [(day.replace(day=1),) for day in days]

            def read_stored_activity() -> DataFrame:
                return filter_by_days(
                    self.sightings.read(month_partitions), "event_date", days
                )

            new_rows = batch.join(read_stored_activity(), batch.columns, "left_anti")
            self.sightings.append(
                new_rows.withColumn("month_start", trunc("event_date", "month"))
            )
        self.table.replace_partitions(
            daily_language_activity(read_stored_activity(), self.languages)
        )
