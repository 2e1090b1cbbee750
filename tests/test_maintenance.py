import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import struct

from devpulse.errors import NotUniqueError
from devpulse.operators.facts import daily_activity, daily_language_activity
from devpulse.operators.sampling import sample_repositories
from devpulse.operators.uniqueness import UniquenessTest
from devpulse.plans import repairs
from devpulse.plans.landing_queries import sample_repo_slice
from devpulse.plans.models import Namespace
from devpulse.plans.retention import LandingArea
from devpulse.plans.upsert import upsert_events
from devpulse.sources.tables import Table
from tests.builders import (
    get_data_file_mtimes,
    make_event,
    make_flattened_events_df,
    languages,
    source,
    to_utc,
)
from tests.comparing import collect_sorted_rows, run_sql
from tests.faults import inject_crash, corrupt_data_files

FIRST, SECOND, THIRD = (date(2020, 1, day) for day in (1, 2, 3))
EXISTING_EVENTS = [make_event(1, "2020-01-01"), make_event(2, "2020-01-02", repo=2)]


@pytest.fixture
def target(spark, tmp_path) -> Namespace:
    return Namespace(spark, str(tmp_path))


def test_uniqueness_check_ignores_nulls_and_compares_ids_as_strings(spark):
    ids = None, None, "1", "01", "1 "
    UniquenessTest(
        make_flattened_events_df(
            spark, [make_event(event_id, None) for event_id in ids]
        )
    ).require_pass()
    with pytest.raises(NotUniqueError, match="'2'"):
        UniquenessTest(
            make_flattened_events_df(spark, [*EXISTING_EVENTS, make_event(2, None)])
        ).require_pass()


def test_deduplication_report_accounts_for_every_row(spark, target):
    events_df = make_flattened_events_df(
        spark,
        [
            *EXISTING_EVENTS,
            *EXISTING_EVENTS,
            make_event(2, None),
            make_event(None, "2020-01-01"),
        ],
    )
    report = repairs.write_deduplicated_events(
        events_df, target.event_model, target.quarantine
    )
    assert report == repairs.DedupeReport(
        rows_kept=2, repeats_removed=3, rows_quarantined=1
    )
    assert collect_sorted_rows(target.event_model.read().select("event_date")) == [
        (FIRST,),
        (SECOND,),
    ]


def test_upsert_moves_rows_between_partitions_and_skips_unaffected_partitions(
    spark, target
):
    table = target.event_model
    table.overwrite(
        make_flattened_events_df(spark, [*EXISTING_EVENTS, make_event(3, None)])
    )
    mtimes_before = get_data_file_mtimes(table.folder((FIRST,)))
    batch_df = make_flattened_events_df(
        spark,
        [
            EXISTING_EVENTS[0],
            *(make_event(event_id, "2020-01-03") for event_id in (2, 3, 4)),
        ],
    )
    outcomes = collect_sorted_rows(
        upsert_events(table, batch_df).select("id", "outcome")
    )
    assert outcomes == [("2", "updated"), ("3", "updated"), ("4", "inserted")]
    date_by_id = dict(collect_sorted_rows(table.read().select("id", "event_date")))
    assert (
        date_by_id == {"1": FIRST, "2": THIRD, "3": THIRD, "4": THIRD}
        and table.read().count() == 4
    )
    assert get_data_file_mtimes(table.folder((FIRST,))) == mtimes_before

    mtimes_before = get_data_file_mtimes(table.path)
    assert upsert_events(table, batch_df).isEmpty()
    assert get_data_file_mtimes(table.path) == mtimes_before


def test_interrupted_upsert_completes_on_retry(spark, target):
    table = target.event_model
    batch_df = make_flattened_events_df(spark, [make_event(2, "2020-01-01")])
    table.overwrite(make_flattened_events_df(spark, EXISTING_EVENTS))
    with inject_crash(Table, "_publish"):
        upsert_events(table, batch_df)
    upsert_events(table, batch_df)
    assert collect_sorted_rows(table.read().select("id", "event_date")) == [
        ("1", FIRST),
        ("2", FIRST),
    ]


def test_repair_recomputes_only_partitions_with_late_arriving_rows(spark, target):
    fact_table = target.activity_fact
    fact_table.overwrite(
        daily_activity(make_flattened_events_df(spark, EXISTING_EVENTS))
    )
    mtimes_before = get_data_file_mtimes(fact_table.folder((SECOND,)))
    events_df = make_flattened_events_df(
        spark,
        [*EXISTING_EVENTS, make_event(3, "2020-01-01", repo=3, loaded="2020-02-01")],
    )
    assert repairs.recompute_late_days(fact_table, events_df, to_utc("2020-02-01")) == [
        FIRST
    ]
    assert collect_sorted_rows(fact_table.read()) == collect_sorted_rows(
        daily_activity(events_df)
    )
    assert get_data_file_mtimes(fact_table.folder((SECOND,))) == mtimes_before


@pytest.mark.parametrize("now_listed", [[], ["Rust"]])
def test_restatement_matches_full_rebuild_and_skips_unchanged_partitions(
    spark, target, now_listed
):
    fact_table = target.language_fact
    events_df = make_flattened_events_df(spark, EXISTING_EVENTS)
    fact_table.overwrite(
        daily_language_activity(events_df, languages(spark, repo1=["Go"], repo2=["C"]))
    )
    mtimes_before = get_data_file_mtimes(fact_table.folder((FIRST,)))
    new_snapshot_df = languages(spark, repo1=["Go"], repo2=now_listed)
    assert collect_sorted_rows(
        repairs.restate_languages(fact_table, events_df, new_snapshot_df)
    )[0] == (SECOND, "C", 1, 0, -1)
    assert collect_sorted_rows(fact_table.read()) == collect_sorted_rows(
        daily_language_activity(events_df, new_snapshot_df)
    )
    assert get_data_file_mtimes(fact_table.folder((FIRST,))) == mtimes_before


@pytest.mark.parametrize("now_listed", [[], ["C", "Rust"], ["C", "C"]])
def test_restatement_with_previous_snapshot_reads_only_affected_partitions(
    spark, target, now_listed
):
    fact_table = target.language_fact
    events_df = make_flattened_events_df(spark, EXISTING_EVENTS)
    old_snapshot_df, new_snapshot_df = (
        languages(spark, repo1=["Go"], repo2=repo_languages)
        for repo_languages in (["C"], now_listed)
    )
    fact_table.overwrite(daily_language_activity(events_df, old_snapshot_df))
    corrupt_data_files(fact_table.folder((FIRST,)))
    changes_df = repairs.restate_languages(
        fact_table, events_df, new_snapshot_df, old_snapshot_df
    )
    assert {row.language_name for row in changes_df.collect()} == {"C"} ^ set(
        now_listed
    )
    expected = [(SECOND, language, 1) for language in sorted(set(now_listed))]
    assert collect_sorted_rows(fact_table.read([(SECOND,)])) == expected
    assert repairs.restate_languages(
        fact_table, events_df, new_snapshot_df, old_snapshot_df
    ).isEmpty()


def test_retention_deletes_only_partitions_at_or_past_age_limit(spark, tmp_path):
    landing_area = LandingArea(spark, str(tmp_path))
    landing_area.add(
        source(spark, [*EXISTING_EVENTS, make_event(3, None, loaded="2020-03-01")])
    )
    unrelated_file = Path(landing_area.table.path, "_notes.txt")
    unrelated_file.touch()
    expected_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(tmp_path).items()
        if str(FIRST) not in name
    }
    assert landing_area.expire(date(2020, 1, 31)) == [FIRST]
    assert landing_area.expire(date(2020, 1, 31)) == []
    assert get_data_file_mtimes(tmp_path) == expected_mtimes and unrelated_file.exists()
    assert collect_sorted_rows(landing_area.table.read().select("id")) == [
        ("2",),
        ("3",),
    ]


def test_sample_contains_about_ten_percent_of_repos_with_all_their_rows(spark, any_dir):
    all_repos_sql = """
        SELECT repo.id, count(*), min(created_at), max(created_at)
        FROM repo_events WHERE repo.id IS NOT NULL GROUP BY ALL
    """
    all_repos = collect_sorted_rows(run_sql(any_dir, all_repos_sql))
    sampled_repos = collect_sorted_rows(sample_repo_slice(spark, any_dir))
    assert set(sampled_repos) <= set(all_repos)
    assert abs(len(sampled_repos) - len(all_repos) / 10) <= 1 + 1.2 * math.sqrt(
        len(all_repos)
    )


def test_sampled_repos_are_retained_as_data_or_fraction_grows(spark):
    def sample_repo_ids(n_repos: int, fraction: float) -> set[int]:
        repos_df = spark.range(n_repos).select(struct("id").alias("repo"))
        return {
            row.id
            for row in sample_repositories(repos_df, fraction)
            .select("repo.id")
            .collect()
        }

    baseline_ids = sample_repo_ids(1000, 0.1)
    assert baseline_ids == {
        repo_id for repo_id in sample_repo_ids(5000, 0.1) if repo_id < 1000
    }
    assert baseline_ids < sample_repo_ids(1000, 0.2)
