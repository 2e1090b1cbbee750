"""Repository tables, updated from a stream of flattened events."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    make_interval,
    pmod,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from devpulse.functions.columns import all_not_null, latest_value
from devpulse.functions.dates import time_slot, utc_day
from devpulse.operators.events import filter_by_event_types, filter_repo_creations
from devpulse.operators.ranking import top_k_per_group
from devpulse.sources.schemas import (
    DAY,
    INSTANT,
    INT,
    INTEREST_TYPES,
    LONG,
    PUSH_EVENT,
    TEXT,
    build_schema,
)
from devpulse.sources.tables import Table
from devpulse.streaming.running import (
    MAX_LATENESS,
    StreamConfig,
    from_stream_time,
    is_on_time,
    drop_local_duplicates,
    to_stream_time,
    watermark_delay,
    with_daily_watermark,
)


@dataclass(frozen=True)
class RepoState:
    """The current state of each repository, upserted after every batch. Query it with `read`.

    Each column holds the earliest or latest value by event time, so updates are idempotent and
    order-independent, and a late event never reverts a rename. A batch therefore only appends one
    row per repository to level 0, and rows are merged on read. After `fold_every` appends to a
    level, its rows are compacted into a single append to the next level.
    """

    spark: SparkSession
    root: str
    fold_every: int = 16

    def __post_init__(self) -> None:
        if self.fold_every < 2:
            raise ValueError("A fold needs at least two additions")

    @property
    def table(self) -> Table:
        schema = build_schema(
            repo_id=LONG,
            repo_name=TEXT,
            first_seen=INSTANT,
            last_seen=INSTANT,
            last_push_at=INSTANT,
            named_at=INSTANT,
            level=INT,
        )
        return Table(self.spark, f"{self.root}/repositories", schema, ("level",))

    def read(self) -> DataFrame:
        """Return the current row for each repository."""
        return self._combine(self.table.read()).drop("named_at")

    def start(self, events: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        """Start the job on a stream of flattened events."""
        event_time = col("created_at")
        updates = events.filter(all_not_null("repo_id", "created_at")).select(
            "repo_id",
            "repo_name",
            event_time.alias("first_seen"),
            event_time.alias("last_seen"),
            when(col("type") == PUSH_EVENT, event_time).alias("last_push_at"),
            when(all_not_null("repo_name"), event_time).alias("named_at"),
        )
        return [config.each_batch("repo_state", updates, self.write_batch)]

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Append state updates and compact any levels that are due.

        Duplicates left by a replay or an interrupted compaction are harmless.
        """
        self._add(updates, level=0)
        level = 0
        while (batch_id + 1) % self.fold_every ** (level + 1) == 0:
            self._add(self.table.read([(level,)]), level + 1)
            self.table.clear((level,))
            level += 1

    def _add(self, updates: DataFrame, level: int) -> None:
        self.table.append(self._combine(updates).withColumn("level", lit(level)))

    @staticmethod
    def _combine(updates: DataFrame) -> DataFrame:
        return updates.groupBy("repo_id").agg(
            latest_value("repo_name", "named_at").alias("repo_name"),
            F.min("first_seen").alias("first_seen"),
            *(
                F.max(name).alias(name)
                for name in ("last_seen", "last_push_at", "named_at")
            ),
        )


@dataclass(frozen=True)
class TrendingRepos:
    """The top `k` repositories by distinct actors who watched or forked, in daily sliding windows.

    Only on-time rows are counted, so a window's state is evicted once it passes the lateness limit.
    """

    spark: SparkSession
    root: str
    k: int = 10
    window_days: int = 7
    lateness: timedelta = MAX_LATENESS

    @property
    def table(self) -> Table:
        schema = build_schema(
            window_start=DAY,
            trend_rank=INT,
            repo_id=LONG,
            n_actors=LONG,
            month_start=DAY,
        )
        return Table(
            self.spark, f"{self.root}/trending_repos", schema, ("month_start",)
        )

    def start(self, events: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        """Start the job on a stream of flattened events. Loads must arrive in order."""
        valid_events = events.filter(
            all_not_null("repo_id", "actor_id") & is_on_time(self.lateness)
        )
        interactions = filter_by_event_types(valid_events, *INTEREST_TYPES).select(
            "event_date", "repo_id", "actor_id"
        )
        window = F.window("day", f"{self.window_days} days", "1 day")
        start_date = utc_day(from_stream_time("window.start"))
        actor_counts = (
            with_daily_watermark(drop_local_duplicates(interactions), self.lateness)
            .select(window, "repo_id", "actor_id")
            .dropDuplicates()
            .groupBy("window", "repo_id")
            .agg(count("*").alias("n_actors"))
            .withColumns(
                {"window_start": start_date, "month_start": trunc(start_date, "month")}
            )
            .drop("window")
        )
        return [config.each_batch("trending_repos", actor_counts, self.write_batch)]

    def write_batch(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Re-rank the stored top `k` with the updated counts, which is safe as counts only grow."""
        self.table.merge(updated_counts, self._leaders)

    def _leaders(self, actor_counts: DataFrame) -> DataFrame:
        grouped = actor_counts.groupBy("month_start", "window_start", "repo_id")
        latest_counts = grouped.agg(F.max("n_actors").alias("n_actors"))
        order_by = [desc("n_actors"), asc("repo_id")]
        return top_k_per_group(
            latest_counts, ["window_start"], order_by, self.k, "trend_rank"
        )


@dataclass(frozen=True)
class EarlyPushes:
    """Joins each repository creation to the pushes within `reach` of it, in either arrival order.

    Only on-time rows are joined, so an event is evicted from state once it can no longer match.
    A stream-stream join compares all rows that share a key, so the join key includes a time bucket
    and a creation is compared only with the pushes in two buckets. To reduce skew from busy
    repositories, pushes are salted across `spread` keys and the creation is replicated to each.
    Do not change `reach` or `spread` for an existing checkpoint.
    """

    spark: SparkSession
    root: str
    reach: timedelta = timedelta(hours=24)
    lateness: timedelta = MAX_LATENESS
    spread: int = 8

    @property
    def table(self) -> Table:
        schema = build_schema(
            repo_id=LONG,
            create_id=TEXT,
            born_at=INSTANT,
            push_id=TEXT,
            pushed_at=INSTANT,
        )
        return Table(self.spark, f"{self.root}/early_pushes", schema)

    def start(self, events: DataFrame, config: StreamConfig) -> list[StreamingQuery]:
        """Start the job on a stream of flattened events. Loads must arrive in order."""
        valid_events = events.filter(
            all_not_null("id", "repo_id") & is_on_time(self.lateness)
        )

        def deduplicate(
            df: DataFrame, repo_col: str, id_col: str, time_col: str
        ) -> DataFrame:
            locally_deduped = drop_local_duplicates(
                df.select("repo_id", "id", "created_at")
            )
            renamed = locally_deduped.toDF(repo_col, id_col, time_col).withColumn(
                time_col, to_stream_time(time_col)
            )
            return renamed.withWatermark(
                time_col, watermark_delay(self.lateness)
            ).dropDuplicates()

        creations = deduplicate(
            filter_repo_creations(valid_events), "repo_id", "create_id", "born_at"
        )
        pushes = deduplicate(
            filter_by_event_types(valid_events, PUSH_EVENT),
            "pushed_repo",
            "push_id",
            "pushed_at",
        )
        bucket_seconds = math.ceil(self.reach.total_seconds())
        # Use seconds because the length of a day interval depends on the time zone.
        join_interval = make_interval(secs=lit(self.reach.total_seconds()))
        creation_bucket = time_slot("born_at", bucket_seconds)
        push_bucket = time_slot("pushed_at", bucket_seconds)
        creations = creations.withColumn(
            "slot", explode(array(creation_bucket, creation_bucket + 1))
        )
        joined = creations.withColumn(
            "salt", explode(lit(list(range(self.spread))))
        ).join(
            pushes,
            (col("repo_id") == col("pushed_repo"))
            & (col("slot") == push_bucket)
            & (col("salt") == pmod(F.hash("push_id"), lit(self.spread)))
            & col("pushed_at").between(col("born_at"), col("born_at") + join_interval),
        )
        joined = joined.withColumns(
            {name: from_stream_time(name) for name in ("born_at", "pushed_at")}
        )
        return [config.append_to("early_pushes", joined, self.table)]
