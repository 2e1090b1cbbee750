import os
from datetime import date, timedelta

import pytest

from devpulse.errors import DataError, NotUniqueError
from devpulse.plans import incremental
from devpulse.plans.build import NODES, _NodeRunner, build_models
from devpulse.plans.daily_run import land_and_build
from devpulse.plans.landing import LandingPaths
from devpulse.plans.models import Namespace
from devpulse.sources.tables import Table
from tests.builders import (
    get_data_file_mtimes,
    make_event,
    make_flattened_events_df,
    languages,
    make_archive_line,
    snapshot,
    source,
    write_hourly_file,
)
from tests.comparing import collect_sorted_rows
from tests.faults import inject_crash, corrupt_data_files

FIRST, SECOND, THIRD = (date(2020, 1, day) for day in (1, 2, 3))
INITIAL_EVENTS = [make_event(1, "2020-01-01"), make_event(2, "2020-01-02")]
INCREMENTAL_EVENTS = [
    make_event("late", "2020-01-01", repo=2),
    make_event(3, "2020-01-02", repo=2),
    make_event(4, "2020-01-03"),
]


@pytest.fixture
def target(spark, tmp_path) -> Namespace:
    return Namespace(spark, str(tmp_path / "models"))


def build(target: Namespace, rows: list[dict], **options) -> dict[str, str]:
    snapshot_df = snapshot(target.spark, repo1=["Go"], repo2=["Go", "C"])
    results = build_models(source(target.spark, rows), snapshot_df, target, **options)
    return {result.node: result.status for result in results}


def test_build_reports_duplicates_and_quarantines_incomplete_rows(target):
    build(
        target,
        [
            *INITIAL_EVENTS,
            make_event(2, "2020-01-03"),
            make_event(None, "2020-01-01"),
            make_event(9, None),
        ],
    )
    assert collect_sorted_rows(target.activity_fact.read()) == [
        (FIRST, 1, 1),
        (SECOND, 1, 1),
    ]
    assert collect_sorted_rows(target.repeated_source_ids.read()) == [("2", 2)]
    assert collect_sorted_rows(target.quarantine.read().select("id")) == [
        ("9",),
        (None,),
    ]


def test_late_arriving_rows_are_excluded_until_backfill(target):
    build(target, INITIAL_EVENTS)
    tables = target.event_model, target.activity_fact, target.language_fact
    mtimes_before = [get_data_file_mtimes(table.folder((FIRST,))) for table in tables]
    build(target, INITIAL_EVENTS + INCREMENTAL_EVENTS)
    assert collect_sorted_rows(target.activity_fact.read()) == [
        (FIRST, 1, 1),
        (SECOND, 2, 2),
        (THIRD, 1, 1),
    ]
    assert [
        get_data_file_mtimes(table.folder((FIRST,))) for table in tables
    ] == mtimes_before

    build(target, INITIAL_EVENTS + INCREMENTAL_EVENTS, since=FIRST)
    assert collect_sorted_rows(target.activity_fact.read())[0] == (FIRST, 2, 2)
    assert collect_sorted_rows(target.language_fact.read())[:2] == [
        (FIRST, "C", 1),
        (FIRST, "Go", 2),
    ]


def test_full_refresh_replaces_all_existing_rows(target):
    build(target, INITIAL_EVENTS)
    build(target, INCREMENTAL_EVENTS[-1:], full_refresh=True)
    assert collect_sorted_rows(target.read_facts()) == [
        (THIRD, "Go", 1, None),
        (THIRD, None, 1, 1),
    ]


def test_failed_test_blocks_downstream_nodes_and_retry_reuses_completed_nodes(target):
    with pytest.raises(NotUniqueError, match="source_test"):
        build(target, INITIAL_EVENTS * 2, strict=True)
    assert not target.event_model.is_built() and not target.activity_fact.is_built()
    mtimes_before = get_data_file_mtimes(target.language_model.path)
    statuses = build(target, INITIAL_EVENTS, strict=True, resume=True)
    assert statuses.pop("language_model") == "reused" and set(statuses.values()) == {
        "ok"
    }
    assert (
        mtimes_before
        and get_data_file_mtimes(target.language_model.path) == mtimes_before
    )


def test_duplicate_ids_in_stored_model_fail_build_before_fact_tables(spark, target):
    target.event_model.overwrite(
        make_flattened_events_df(spark, [INITIAL_EVENTS[0], *INITIAL_EVENTS])
    )
    with pytest.raises(NotUniqueError, match="model_test"):
        build(target, INITIAL_EVENTS)
    assert not target.activity_fact.is_built() and not target.language_fact.is_built()


def test_incremental_build_checks_new_ids_against_all_partitions(target):
    build(target, [INITIAL_EVENTS[0], *INITIAL_EVENTS, make_event(5, "2020-01-01")])
    build(
        target,
        [
            INITIAL_EVENTS[0],
            *INITIAL_EVENTS,
            make_event(5, "2020-01-01"),
            make_event(5, "2020-01-03"),
        ],
    )
    assert collect_sorted_rows(target.repeated_source_ids.read()) == [("5", 2)]
    # Once the earlier version is gone from the source, deduplication lets the later one into the model.
    for _ in range(2):
        with pytest.raises(NotUniqueError, match="model_test"):
            build(target, [make_event(5, "2020-01-03"), make_event(6, "2020-01-04")])


@pytest.mark.parametrize("resume", [False, True])
def test_build_can_restart_after_crash(target, resume):
    build(target, INITIAL_EVENTS)
    with inject_crash(incremental, "update_activity_fact"):
        build(target, INITIAL_EVENTS + INCREMENTAL_EVENTS)
    statuses = build(target, INITIAL_EVENTS + INCREMENTAL_EVENTS, resume=resume)
    assert statuses["event_model"] == ("reused" if resume else "ok")
    assert collect_sorted_rows(target.activity_fact.read()) == [
        (FIRST, 1, 1),
        (SECOND, 2, 2),
        (THIRD, 1, 1),
    ]


@pytest.mark.parametrize("node", NODES)
def test_resume_after_crash_at_any_node_produces_same_result(target, node):
    build(target, INITIAL_EVENTS)
    with inject_crash(_NodeRunner, node):
        build(target, INITIAL_EVENTS + INCREMENTAL_EVENTS, since=FIRST)
    assert build(target, INITIAL_EVENTS + INCREMENTAL_EVENTS, resume=True)[node] == "ok"
    assert collect_sorted_rows(target.activity_fact.read()) == [
        (FIRST, 2, 2),
        (SECOND, 2, 2),
        (THIRD, 1, 1),
    ]
    assert target.language_fact.read().count() == 5


def test_facts_and_quarantine_prune_partitions_before_high_water_mark(
    spark, target, tmp_path
):
    landing_table = Table(
        spark, str(tmp_path / "landed"), target.event_model.schema, ("event_date",)
    )
    old_days = [FIRST - timedelta(days=age) for age in range(300)]
    history = [
        *INITIAL_EVENTS,
        *(make_event(day, str(day)) for day in old_days),
        make_event(8, None),
    ]
    landing_table.overwrite(
        make_flattened_events_df(
            spark, [*history, *INCREMENTAL_EVENTS, make_event(None, "2020-01-03")]
        )
    )
    build(target, [*history, make_event(None, "2020-01-01")])
    for table in landing_table, target.event_model:
        corrupt_data_files(*(table.folder((day,)) for day in old_days))
    runner = _NodeRunner(
        landing_table.read(), snapshot(spark), target, False, None, SECOND
    )
    runner._quarantine_since(SECOND)
    assert (runner.activity_fact(), runner.language_fact()) == (1, 1)
    assert collect_sorted_rows(target.quarantine.read().select("event_date")) == [
        (FIRST,),
        (THIRD,),
        (None,),
    ]


def test_resumed_build_ignores_stale_duplicate_id_list(target):
    build(target, INITIAL_EVENTS, stop_after="source_test")
    statuses = build(target, INITIAL_EVENTS * 2, resume=True)
    assert (statuses["source_test"], statuses["model_test"]) == ("reused", "ok")
    assert collect_sorted_rows(target.event_model.read().select("id")) == [
        ("1",),
        ("2",),
    ]


def test_full_refresh_to_new_path_updates_catalog_without_dropping_data(
    spark, tmp_path
):
    old_target, new_target = (
        Namespace(spark, str(tmp_path / name), "repointed") for name in ("old", "new")
    )
    build(old_target, INITIAL_EVENTS)
    build(new_target, INCREMENTAL_EVENTS[-1:], full_refresh=True)
    assert collect_sorted_rows(
        spark.table("repointed.daily_activity").select("report_date")
    ) == [(THIRD,)]
    assert old_target.activity_fact.read().count() == 2
    spark.range(3).write.saveAsTable("repointed.managed")
    with pytest.raises(DataError, match="its own data"):
        new_target.activity_fact.register("repointed.managed")


def test_build_accepts_named_sources_and_publishes_models_with_descriptions(
    spark, tmp_path
):
    languages_path = str(tmp_path / "languages")
    snapshot(spark, repo1=["Go"]).write.parquet(languages_path)
    target = Namespace(
        spark, os.path.relpath(tmp_path / "models"), database="published"
    )
    for rows in INITIAL_EVENTS, INITIAL_EVENTS + INCREMENTAL_EVENTS:
        source(spark, rows).createOrReplaceTempView("create_events")
        build_models("create_events", languages_path, target)
    report_dates_df = spark.table("published.daily_activity").select("report_date")
    assert collect_sorted_rows(report_dates_df) == [(FIRST,), (SECOND,), (THIRD,)]
    assert (
        spark.catalog.getTable("published.events").description
        == target.event_model.description
    )


def test_daily_run_is_idempotent_and_order_independent(spark, tmp_path, target):
    paths = LandingPaths.under(str(tmp_path / "lake"), str(tmp_path / "archive"))
    for day in FIRST, SECOND:
        write_hourly_file(
            paths.hour_files,
            f"{day}-9",
            [make_archive_line(day, f"{day}T09:00:00Z")] * 2,
        )
    for day in SECOND, FIRST, FIRST:
        land_and_build([day], paths, snapshot(spark, repo1=["Go"]), target)
    assert collect_sorted_rows(target.activity_fact.read()) == [
        (FIRST, 1, 1),
        (SECOND, 1, 1),
    ]


def test_daily_run_includes_late_arriving_events_in_facts(spark, tmp_path, target):
    paths = LandingPaths.under(str(tmp_path / "lake"), str(tmp_path / "archive"))
    for file_day, event_day in (SECOND, SECOND), (THIRD, FIRST):
        write_hourly_file(
            paths.hour_files,
            f"{file_day}-9",
            [make_archive_line(event_day, f"{event_day}T09:00:00Z")],
        )
        land_and_build([file_day], paths, snapshot(spark, repo1=["Go"]), target)
    assert collect_sorted_rows(target.activity_fact.read()) == [
        (FIRST, 1, 1),
        (SECOND, 1, 1),
    ]


def test_high_water_mark_is_latest_non_empty_partition(spark, target):
    table = target.event_model
    assert incremental.get_high_water_mark(table) == date(1900, 1, 1)
    table.overwrite(
        make_flattened_events_df(spark, [*INITIAL_EVENTS, make_event(9, None)])
    )
    assert incremental.get_high_water_mark(table) == SECOND
    table.replace_partitions(make_flattened_events_df(spark, []), covering=[(SECOND,)])
    assert incremental.get_high_water_mark(table) == FIRST


def test_crash_during_publish_restarts_from_original_high_water_mark(spark, target):
    table = target.event_model
    events_df = make_flattened_events_df(spark, INITIAL_EVENTS + INCREMENTAL_EVENTS)
    incremental.update_event_model(
        table, make_flattened_events_df(spark, INITIAL_EVENTS)
    )
    with inject_crash(Table, "replace_partitions"):
        incremental.update_event_model(table, events_df)
    # Day 3 was published but day 2 was not, so the table's latest date is not a safe high-water mark.
    table.replace_partitions(make_flattened_events_df(spark, INCREMENTAL_EVENTS[-1:]))
    incremental.update_event_model(table, events_df)
    assert collect_sorted_rows(table.read().select("id")) == [
        ("1",),
        ("2",),
        ("3",),
        ("4",),
    ]


def test_unmatched_language_is_removed_from_high_water_mark_partition(spark, target):
    fact_table = target.language_fact
    events_df = make_flattened_events_df(spark, INITIAL_EVENTS)
    incremental.update_language_fact(
        fact_table, events_df, languages(spark, repo1=["Go"])
    )
    incremental.update_language_fact(
        fact_table, events_df, languages(spark, other=["Go"])
    )
    assert collect_sorted_rows(fact_table.read()) == [(FIRST, "Go", 1)]
