"""Deduplicate an at-least-once event stream into a flat table with one row per id."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions.columns import all_not_null
from devpulse.functions.dates import utc_month
from devpulse.operators.joins import not_yet_in
from devpulse.operators.uniqueness import VERSION_COLUMNS, deduplicate_by_id
from devpulse.sources.schemas import DAY, FLAT_EVENT_SCHEMA, INSTANT, LONG, build_schema
from devpulse.sources.tables import Table
from devpulse.sources.workspace import MaterializedResult
from devpulse.streaming.running import StreamConfig

_ROW_SCHEMA = build_schema(FLAT_EVENT_SCHEMA, loaded_at=INSTANT)


@dataclass(frozen=True)
class EventDeduplicator:
    """Keeps the first-loaded version of each id in an append-only table.

    A duplicate can arrive months later, so no watermark could safely evict ids from a state store.
    Batches are checked against the table's existing ids instead, which also makes them idempotent.
    """

    spark: SparkSession
    root: str

    @property
    def table(self) -> Table:
        """The output table, partitioned by month to avoid a small file per late day per batch."""
        schema = build_schema(_ROW_SCHEMA, month_start=DAY)
        path = f"{self.root}/unique_events"
        return Table(self.spark, path, schema, ("month_start",), sort_by=("id",))

    @property
    def quarantine(self) -> Table:
        schema = build_schema(_ROW_SCHEMA, batch_id=LONG)
        return Table(
            self.spark, f"{self.root}/incomplete_events", schema, ("batch_id",)
        )

    def start(self, events: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        """Start the job on a stream of flattened events. Loads must arrive whole and in order."""
        return [
            config.each_batch(
                "unique_events", events.select(_ROW_SCHEMA.names), self.write_batch
            )
        ]

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Append events with new ids, and quarantine rows with a null id or timestamp."""
        order_by = ["loaded_at", *VERSION_COLUMNS]
        is_complete = all_not_null("id", "created_at")
        batch = MaterializedResult(
            deduplicate_by_id(events, order_by, is_complete), split_by="rejected"
        )
        incomplete_events = batch.rows.filter("rejected").withColumn(
            "batch_id", lit(batch_id)
        )
        self.quarantine.replace_partitions(incomplete_events)
        new_events = batch.rows.filter(~col("rejected"))
        # Avoid `is_built` here: a killed job can leave rows without writing the success marker.
        if self.table.partitions():
            new_events = not_yet_in(new_events, self.table.read(), "id")
        self.table.append(new_events.withColumn("month_start", utc_month("created_at")))
        batch.discard()
