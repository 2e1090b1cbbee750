"""Streaming ingestion of hourly files, as an alternative to the daily batch schedule."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from devpulse.operators.events import validate_event_types
from devpulse.operators.lines import (
    parse_and_validate_lines,
    filter_invalid_lines,
    filter_valid_lines,
    clear_valid_raw_lines,
)
from devpulse.sources.hour_files import read_hour_files
from devpulse.sources.schemas import (
    BAD_LINE_SCHEMA,
    DAY,
    LONG,
    SOURCE_EVENT_SCHEMA,
    build_schema,
)
from devpulse.sources.tables import Table
from devpulse.sources.workspace import cached
from devpulse.streaming.running import StreamConfig

_QUERY_NAME = "landing"
# Sentinel batch id for a partition compacted from multiple batches.
_COMPACTED_BATCH_ID = -1


@dataclass(frozen=True)
class StreamLanding:
    """Ingests each line exactly once: a batch has its own partitions, which a replay overwrites."""

    spark: SparkSession
    root: str

    @property
    def table(self) -> Table:
        schema = build_schema(SOURCE_EVENT_SCHEMA, event_date=DAY, batch_id=LONG)
        return Table(
            self.spark, f"{self.root}/source_events", schema, ("event_date", "batch_id")
        )

    @property
    def quarantine(self) -> Table:
        schema = build_schema(BAD_LINE_SCHEMA, batch_id=LONG)
        return Table(self.spark, f"{self.root}/bad_lines", schema, ("batch_id",))

    def start(
        self, files: DataFrame, event_types: Iterable[str], config: StreamConfig
    ) -> list[StreamingQuery]:
        """Ingest the given event types from a stream of paths, e.g. from `stream_hour_files`."""
        # In a stream, current_timestamp is checkpointed per batch, so replays write the same rows.
        timestamped_files = files.select(
            "path", unix_micros(current_timestamp()).alias("micros")
        )
        write_batch = partial(self.write_batch, validate_event_types(event_types))
        return [config.each_batch(_QUERY_NAME, timestamped_files, write_batch)]

    def write_batch(
        self, event_types: list[str], files: DataFrame, batch_id: int
    ) -> None:
        """Parse one batch of files, write the valid lines and quarantine the invalid ones."""
        file_rows = files.collect()
        if not file_rows:
            return
        raw_lines = read_hour_files(self.spark, [row.path for row in file_rows])
        should_keep = col("reason").isNotNull() | col("type").isin(event_types)
        parsed_lines = clear_valid_raw_lines(
            parse_and_validate_lines(raw_lines, with_payload=True).filter(should_keep)
        )
        timestamped_lines = parsed_lines.withColumn(
            "loaded_at", timestamp_micros(lit(file_rows[0].micros))
        )
        with cached(timestamped_lines.withColumn("batch_id", lit(batch_id))) as lines:
            self.quarantine.replace_partitions(filter_invalid_lines(lines))
            self.table.replace_partitions(filter_valid_lines(lines))

    def compact(self, config: StreamConfig) -> int:
        """Compact each day's committed batches into one partition. The stream must be stopped.

        Returns the number of days rewritten. A batch that may still be replayed keeps its own
        partition. Downstream streaming readers will treat the compacted files as new input.
        """
        self.table.finish_rewrite()
        last_committed = config.last_committed(self.spark, _QUERY_NAME)
        partitions = self.table.partitions()
        batches_per_day = Counter(
            day for day, batch_id in partitions if batch_id <= last_committed
        )
        days = {day for day, count in batches_per_day.items() if count > 1}
        if days:
            df = self.table.read(
                partition for partition in partitions if partition[0] in days
            )
            new_batch_id = when(
                col("batch_id") > last_committed, col("batch_id")
            ).otherwise(_COMPACTED_BATCH_ID)
            self.table.rewrite_partitions(
                df.withColumn("batch_id", new_batch_id), zip(days)
            )
        return len(days)
