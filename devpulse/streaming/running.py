"""Shared streaming utilities: the event source, query configuration and late data handling."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from devpulse.functions.columns import ColumnOrName
from devpulse.functions.dates import day_start, micros_between
from devpulse.operators.events import flatten_events
from devpulse.session import using_settings
from devpulse.sources.schemas import SOURCE_EVENT_SCHEMA
from devpulse.sources.storage import create_file_stream_reader, glob
from devpulse.sources.tables import Table

MAX_LATENESS = timedelta(days=7)

# 2000 years in whole days, enough to shift even year 1 past the Unix epoch.
_SHIFT_MICROS = timedelta(days=730_485) // timedelta(microseconds=1)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and state partitioning settings for a streaming job.

    `every` is the trigger interval, such as "5 minutes". Without it, the job processes the
    available data and stops. Restarting with the same `checkpoint`, a directory in shared storage,
    resumes the job. The number of state partitions is fixed on the first start: `state_partitions`
    if set, otherwise the session's shuffle partition count.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None

    def each_batch(
        self,
        query_name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows and id to `write_batch`."""
        writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
        return self._start(df.sparkSession, writer, query_name)

    def append_to(self, query_name: str, df: DataFrame, table: Table) -> StreamingQuery:
        """Start a query that appends each row to a table exactly once."""
        writer = df.select(table.schema.names).writeStream.format(table.file_format)
        return self._start(
            df.sparkSession, writer.option("path", table.path), query_name
        )

    def last_committed(self, spark: SparkSession, query_name: str) -> int:
        """Return the last committed batch id, or -1. Committed batches are never replayed."""
        commit_paths = glob(spark, f"{self.checkpoint}/{query_name}/commits/[0-9]*")
        return max((int(path.rpartition("/")[2]) for path in commit_paths), default=-1)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, query_name: str
    ) -> StreamingQuery:
        settings = {
            # No output waits for the watermark, so state eviction can wait for a batch with data.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            # All branches of a job read the same input, so an idle one need not delay eviction.
            "spark.sql.streaming.multipleWatermarkPolicy": "max",
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/{query_name}")
        with using_settings(spark, settings):
            return writer.trigger(**trigger).start()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def stream_events(
    spark: SparkSession, source_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream and flatten source events from Parquet files anywhere under `source_dir`."""
    reader = create_file_stream_reader(spark, max_files_per_batch).schema(
        SOURCE_EVENT_SCHEMA
    )
    return flatten_events(reader.parquet(source_dir))


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, ahead of `dropDuplicates`.

    Streaming `dropDuplicates` has no map-side aggregation, so all duplicates of a row would be
    shuffled to one task. This leaves one per Arrow batch. Set the watermark afterwards.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def is_on_time(lateness: timedelta) -> Column:
    """Return whether a row was loaded at or after its event time, and at most `lateness` later.

    With a watermark alone, whether a late row is dropped depends on batch boundaries. This
    predicate uses only the row itself, so the result is independent of batching.
    """
    delay_micros = micros_between("created_at", "loaded_at")
    return coalesce(
        delay_micros.between(0, lateness // timedelta(microseconds=1)), lit(False)
    )


def watermark_delay(lateness: timedelta) -> str:
    """Return a watermark delay that never drops an on-time row, provided loads arrive in order.

    The extra second keeps a row that is exactly `lateness` late strictly ahead of the watermark.
    """
    return f"{int(lateness.total_seconds()) + 1} seconds"


def to_stream_time(timestamp: ColumnOrName) -> Column:
    """Shift a timestamp past the epoch, as Spark's watermark starts there and drops older rows."""
    return timestamp_micros(unix_micros(timestamp) + _SHIFT_MICROS)


def from_stream_time(shifted_timestamp: ColumnOrName) -> Column:
    """Restore the original timestamp by reversing `to_stream_time`."""
    return timestamp_micros(unix_micros(shifted_timestamp) - _SHIFT_MICROS)


def with_daily_watermark(df: DataFrame, lateness: timedelta) -> DataFrame:
    """Replace `event_date` with a watermarked `day` column: the start of the day in stream time."""
    with_day = df.withColumn("day", to_stream_time(day_start("event_date"))).drop(
        "event_date"
    )
    # Allow an extra day, since `day` can be up to a day earlier than the event time.
    return with_day.withWatermark("day", watermark_delay(lateness + timedelta(days=1)))
