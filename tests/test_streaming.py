"""Tests for streaming jobs, stopped after each input batch and restarted from their checkpoints."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from devpulse.sources import storage
from devpulse.sources.hour_files import stream_hour_files
from devpulse.sources.schemas import SOURCE_EVENT_SCHEMA
from devpulse.sources.tables import Table
from devpulse.streaming.facts import LiveActivityFact, LiveLanguageFact
from devpulse.streaming.landing import StreamLanding
from devpulse.streaming.repositories import EarlyPushes, RepoState, TrendingRepos
from devpulse.streaming.running import (
    StreamConfig,
    stream_events,
    drop_local_duplicates,
    await_queries,
)
from devpulse.streaming.unique_events import EventDeduplicator
from tests.builders import (
    make_arrow_table,
    get_data_file_mtimes,
    make_event,
    make_flattened_events_df,
    languages,
    make_archive_line,
    write_hourly_file,
)
from tests.comparing import collect_sorted_rows
from tests.faults import inject_crash

NEW_YEAR = date(2020, 1, 1)
REPO_CREATION_PAYLOAD = {"ref_type": "repository"}


class StreamHarness:
    """Manage the input directory and checkpoint location for a streaming job under test."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.inbox = folder / "inbox"
        self.root = str(folder / "tables")
        self.schedule = StreamConfig(str(folder / "progress"), state_partitions=2)
        self.inbox.mkdir()

    def deliver(self, job, *rows: dict) -> int:
        """Add input rows, process all pending input and return the state store row count."""
        if rows:
            file_name = f"{len(list(self.inbox.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(rows, SOURCE_EVENT_SCHEMA), self.inbox / file_name
            )
        queries = job.start(stream_events(self.spark, str(self.inbox)), self.schedule)
        await_queries(queries)
        return sum(
            state.numRowsTotal for state in queries[0].lastProgress.stateOperators
        )

    def deliver_twice(self, job, *rows: dict) -> int:
        """Crash the job after it writes the batch, then restart it to force a replay."""
        with inject_crash(type(job), "write_batch", after=True):
            self.deliver(job, *rows)
        return self.deliver(job)


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_local_deduplication_keeps_distinct_rows_and_drops_most_duplicates(spark):
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS n", "'é' AS text"
    )
    deduplicated_rows = collect_sorted_rows(drop_local_duplicates(df))
    assert (
        set(deduplicated_rows) == {(1, "é"), (2, "é"), (None, "é")}
        and len(deduplicated_rows) < 100
    )


def test_each_line_is_ingested_exactly_once(spark, feed):
    job = StreamLanding(spark, feed.root)

    def process_available_files() -> None:
        stream = stream_hour_files(spark, str(feed.inbox), max_files_per_batch=1)
        await_queries(job.start(stream, ["CreateEvent"], feed.schedule))

    # The truncated line is synthetic test data.
    write_hourly_file(
        feed.inbox, "2020-06-07-5", [make_archive_line(1), make_archive_line(1), "{cut"]
    )
    with inject_crash(StreamLanding, "write_batch", after=True):
        process_available_files()
    write_hourly_file(
        feed.inbox,
        "2020-06-07-4",
        [make_archive_line(2), make_archive_line(3, kind="PushEvent")],
    )
    write_hourly_file(
        feed.inbox, "2020-06-07-04", [make_archive_line("in a stray file")]
    )
    process_available_files()
    assert collect_sorted_rows(job.table.read().select("id")) == [
        ("1",),
        ("1",),
        ("2",),
    ]
    assert collect_sorted_rows(job.quarantine.read().select("raw_line")) == [("{cut",)]


def test_committed_batches_compact_into_one_file_and_replay_is_idempotent(spark, feed):
    job = StreamLanding(spark, feed.root)

    def ingest_hours(*hours: int) -> None:
        for hour in hours:
            write_hourly_file(
                feed.inbox, f"2020-06-07-{hour}", [make_archive_line(hour)]
            )
        stream = stream_hour_files(spark, str(feed.inbox), max_files_per_batch=1)
        await_queries(job.start(stream, ["CreateEvent"], feed.schedule))

    ingest_hours(1, 2)
    with inject_crash(StreamLanding, "write_batch", after=True):
        ingest_hours(3)
    with inject_crash(Table, "clear", after=True):
        job.compact(feed.schedule)
    ingest_hours()
    assert (job.compact(feed.schedule), job.compact(feed.schedule)) == (1, 0)
    assert collect_sorted_rows(job.table.read().select("id")) == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert len(get_data_file_mtimes(job.table.path)) == 1


def test_deduplicator_keeps_first_loaded_event_despite_late_duplicates(spark, feed):
    job = EventDeduplicator(spark, feed.root)
    feed.deliver(
        job,
        make_event(1, "2020-01-02", repo=5),
        make_event(1, "2020-01-01", loaded="2020-01-03"),
    )
    initial_mtimes = get_data_file_mtimes(job.table.path)
    late_duplicate = make_event(1, "2019-01-01", loaded="2021-01-01")
    feed.deliver_twice(
        job, late_duplicate, make_event(2, "2021-01-01"), make_event(None, "2021-01-01")
    )
    assert collect_sorted_rows(job.table.read().select("id", "repo_id")) == [
        ("1", 5),
        ("2", 1),
    ]
    assert initial_mtimes.items() < get_data_file_mtimes(job.table.path).items()
    assert job.quarantine.read().count() == 1


def test_all_incomplete_rows_are_quarantined_and_excluded_from_deduplication(
    spark, feed
):
    job = EventDeduplicator(spark, feed.root)
    null_timestamp_rows = [
        make_event(event_id, None) for event_id in (1, "", ":é:\n:", None)
    ]
    incomplete_rows = [make_event(None, "2020-01-01"), *null_timestamp_rows] * 2
    feed.deliver_twice(job, *incomplete_rows)
    assert job.table.read().isEmpty()
    versions = [make_event(1, "2020-01-02", repo=repo) for repo in (None, 7, 7, 8)]
    feed.deliver_twice(
        job, *incomplete_rows, *versions, make_event("", "2020-01-02", repo=None)
    )
    job.write_batch(make_flattened_events_df(spark, []), 2)
    assert collect_sorted_rows(job.table.read().select("id", "repo_id")) == [
        ("", None),
        ("1", 7),
    ]
    quarantined_df = job.quarantine.read().drop("batch_id")
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        make_flattened_events_df(spark, incomplete_rows * 2).select(
            quarantined_df.columns
        )
    )


def test_crash_after_first_batch_write_does_not_duplicate_ids(spark, feed):
    job = EventDeduplicator(spark, feed.root)
    with inject_crash(storage, "write_note", call=2):
        feed.deliver(job, make_event(1, "2020-01-01"))
    assert job.table.read().count() == 1 and not job.table.is_built()
    feed.deliver(job)
    assert job.table.read().count() == 1


def test_live_activity_fact_counts_rows_within_allowed_lateness_and_evicts_old_state(
    spark, feed
):
    job = LiveActivityFact(spark, feed.root)
    feed.deliver(
        job,
        make_event(1, "2020-01-01"),
        make_event(2, "2020-01-08T23:59:59", "PushEvent"),
    )
    event_time = "2020-01-01T23:59:59"
    cutoff = "2020-01-08T23:59:59"
    n_state_rows = feed.deliver_twice(
        job,
        make_event(1, event_time, loaded=cutoff),
        make_event(3, event_time, repo=2, loaded=cutoff),
        make_event("too late", event_time, repo=3, loaded=f"{cutoff}.000001"),
        make_event("too early", "2030-01-01", loaded=cutoff),
    )
    assert collect_sorted_rows(job.table.read()) == [
        (NEW_YEAR, 2, 2),
        (date(2020, 1, 8), 1, 0),
    ]
    assert collect_sorted_rows(job.set_aside.read().select("id")) == [
        ("too early",),
        ("too late",),
    ]

    feed.deliver(job, make_event(4, "2020-03-01", "PushEvent"))
    assert (
        n_state_rows > feed.deliver(job, make_event(5, "2020-03-01", "PushEvent")) == 1
    )


def test_live_language_fact_counts_each_repo_once_regardless_of_lateness(spark, feed):
    job = LiveLanguageFact(
        spark, feed.root, languages(spark, repo1=["Go"], repo2=["Go", "C"])
    )
    feed.deliver(
        job,
        make_event(1, "2020-01-01"),
        make_event(2, "2020-01-01", "PushEvent", repo=2),
    )
    assert collect_sorted_rows(job.table.read()) == [(NEW_YEAR, "Go", 1)]
    feed.deliver_twice(
        job, *(make_event(3, "2020-01-01", repo=r, loaded="2021-01-01") for r in (1, 2))
    )
    assert collect_sorted_rows(job.table.read()) == [
        (NEW_YEAR, "C", 1),
        (NEW_YEAR, "Go", 2),
    ]


def test_late_event_does_not_revert_repo_rename(spark, feed):
    job = RepoState(spark, feed.root)
    feed.deliver(
        job,
        make_event(1, "2020-02-01", name="new"),
        make_event(2, "2020-03-01", name=None),
    )
    feed.deliver_twice(
        job, make_event(3, "2020-01-01", "PushEvent", name="a", loaded="2020-04-01")
    )
    january = datetime(2020, 1, 1)
    march = datetime(2020, 3, 1)
    assert collect_sorted_rows(job.read()) == [(1, "new", january, march, january)]


def test_repo_state_writes_only_batch_repos_until_compaction(spark, feed):
    job = RepoState(spark, feed.root, fold_every=3)
    feed.deliver(
        job, *(make_event(repo, "2020-01-01", repo=repo) for repo in range(500))
    )
    initial_mtimes = get_data_file_mtimes(job.table.path)
    feed.deliver(job, *[make_event(0, "2020-02-01", repo=7, name="renamed")] * 3)
    assert (
        initial_mtimes.items() < get_data_file_mtimes(job.table.path).items()
        and job.table.read().count() == 501
    )
    feed.deliver(job, make_event(0, "2020-01-15", repo=7))
    assert job.table.read().count() == job.read().count() == 500
    assert job.read().filter("repo_id = 7").first().repo_name == "renamed"


def test_on_time_pre_epoch_events_are_counted_in_every_stream(spark, feed):
    jobs = [
        job_class(spark, feed.root) for job_class in (LiveActivityFact, EarlyPushes)
    ]
    jobs.append(TrendingRepos(spark, feed.root, window_days=1))
    days = [date(1969, 12, 20), date(1970, 1, 1)]
    for day in days:
        event_types = "CreateEvent", "PushEvent", "WatchEvent"
        for job in jobs:
            feed.deliver(
                job,
                *(
                    make_event(
                        f"{event_type} {day}",
                        str(day),
                        event_type,
                        payload=REPO_CREATION_PAYLOAD,
                    )
                    for event_type in event_types
                ),
            )
    fact_rows, push_rows, trending_rows = (
        collect_sorted_rows(job.table.read()) for job in jobs
    )
    assert fact_rows == [(day, 1, 1) for day in days]
    assert (
        [row[-1].date() for row in push_rows]
        == [row[0] for row in trending_rows]
        == days
    )


def test_trending_repos_reranks_across_batches_and_evicts_old_windows(spark, feed):
    def make_watch_event(
        repo_id: int, actor_id: int, event_time: str = "2020-01-01"
    ) -> dict:
        return make_event(0, event_time, "WatchEvent", repo_id, actor_id)

    def get_top_repos() -> list[tuple]:
        return collect_sorted_rows(
            job.table.read().select("window_start", "repo_id", "n_actors")
        )

    job = TrendingRepos(spark, feed.root, k=1, window_days=2)
    new_years_eve = date(2019, 12, 31)
    feed.deliver(job, make_watch_event(1, 1), make_watch_event(2, 1))
    assert get_top_repos() == [(new_years_eve, 1, 1), (NEW_YEAR, 1, 1)]
    n_state_rows = feed.deliver_twice(
        job,
        make_watch_event(1, 1),
        make_watch_event(2, 2),
        make_watch_event(3, 1, "2020-03-01"),
    )
    assert get_top_repos()[:2] == [(new_years_eve, 2, 2), (NEW_YEAR, 2, 2)]
    assert n_state_rows > feed.deliver(job, make_watch_event(3, 1, "2020-03-01")) == 4


def test_early_pushes_joins_creations_in_any_arrival_order_and_evicts_old_state(
    spark, feed
):
    def make_push_event(event_id: str, event_time: str) -> dict:
        return make_event(event_id, event_time, "PushEvent", loaded="2020-01-03")

    job = EarlyPushes(spark, feed.root)
    feed.deliver(
        job,
        make_push_event("before", "2020-01-01T11:59:59"),
        make_push_event("at once", "2020-01-01T12:00"),
    )
    create_event = make_event(
        "birth", "2020-01-01T12:00", payload=REPO_CREATION_PAYLOAD, loaded="2020-01-03"
    )
    n_state_rows = feed.deliver(
        job,
        create_event,
        create_event,
        make_push_event("at once", "2020-01-01T12:00"),
        make_push_event("just in time", "2020-01-02T12:00"),
        make_push_event("after", "2020-01-02T12:00:00.000001"),
        make_event("other birth", "2020-03-01", repo=2, payload=REPO_CREATION_PAYLOAD),
        make_event("other push", "2020-03-01", "PushEvent", repo=3),
    )
    pairs = collect_sorted_rows(job.table.read().select("create_id", "push_id"))
    assert pairs == [("birth", "at once"), ("birth", "just in time")]
    assert (
        feed.deliver(job, make_event("other push", "2020-03-01", "PushEvent", repo=3))
        < n_state_rows / 2
    )
