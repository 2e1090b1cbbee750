"""Test that approximate aggregations stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, date_sub, length, lit, when

from devpulse.analytics import estimates, queries
from tests.builders import languages
from tests.comparing import (
    assert_estimates_within_tolerance,
    run_reference_query,
    collect_sorted_rows,
)


def assert_close_counts(
    actual: list[tuple], expected: list[tuple], n_estimates: int
) -> None:
    """Assert that the last `n_estimates` columns are within tolerance and the rest match exactly."""
    assert [row[:-n_estimates] for row in actual] == [
        row[:-n_estimates] for row in expected
    ]
    for i in range(-n_estimates, 0):
        assert_estimates_within_tolerance(
            [row[i] for row in actual], [row[i] for row in expected]
        )


def test_daily_distinct_counts_are_within_tolerance(spark, any_dir):
    sql = """
        SELECT event_date, language_name, count(DISTINCT repo_id), count(DISTINCT actor_id)
        FROM language_events WHERE event_date IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(queries.approx_daily_language_repos(spark, any_dir))
    assert_close_counts(actual, run_reference_query(any_dir, sql), n_estimates=2)


def test_daily_sketch_rollups_are_within_tolerance(spark, any_dir):
    sql = """
        SELECT grain, date_trunc(grain, event_date)::DATE, language_name,
            count(DISTINCT event_date), count(DISTINCT repo_id)
        FROM language_events, (VALUES ('week'), ('month'), ('year')) AS grains(grain)
        WHERE event_date IS NOT NULL AND repo_id IS NOT NULL GROUP BY ALL
    """
    actual = collect_sorted_rows(
        queries.approx_repos_from_daily_summaries(spark, any_dir)
    )
    assert_close_counts(actual, run_reference_query(any_dir, sql), n_estimates=1)


def test_period_overlap_is_within_tolerance(spark, any_dir):
    sql = """
        SELECT language_name, count(*) FILTER (early), count(*) FILTER (late),
            count(*) FILTER (early AND late), count(*)
        FROM (
            SELECT language_name, actor_id,
                min(event_date) < '2020-03-11' AS early, max(event_date) >= '2020-03-11' AS late
            FROM language_events WHERE event_date IS NOT NULL AND actor_id IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
    """
    actual = collect_sorted_rows(queries.approx_period_overlap(spark, any_dir))
    for row, (*expected, n_actors) in zip(
        actual, run_reference_query(any_dir, sql), strict=True
    ):
        assert row[0] == expected[0] and row[3] <= min(row[1:3])
        assert row[1:] == pytest.approx(expected[1:], abs=max(2, 0.06 * n_actors))


def test_high_cardinality_sketches_are_accurate_compact_and_ignore_duplicates(spark):
    row_id = col("id")
    languages_df = languages(spark, tool=["Go"])
    split_date = date(2020, 3, 11)
    # Two days with 300,000 distinct IDs each, 100,000 of which appear on both days.
    entity_id = when(row_id < 300_000, row_id).otherwise(row_id - 100_000)
    events_df = spark.range(600_000).select(
        current_timestamp().alias("created_at"),
        date_sub(lit(split_date), (row_id < 300_000).cast("int")).alias("event_date"),
        lit("tool").alias("repo_name"),
        entity_id.alias("repo_id"),
        entity_id.alias("actor_id"),
    )
    overlap = estimates.estimate_period_overlap(
        events_df, languages_df, split_date
    ).first()
    assert overlap[1:] == pytest.approx((300_000, 300_000, 100_000), abs=0.03 * 500_000)

    sketches_df = estimates.build_daily_repo_sketches(events_df, languages_df)
    assert sketches_df.agg(F.max(length("repos"))).first()[0] < 70_000
    weekly_row = estimates.estimate_repos_by_period(sketches_df, ["week"]).first()
    assert weekly_row.active_repos == pytest.approx(500_000, rel=0.05)

    daily_counts = collect_sorted_rows(
        estimates.estimate_daily_language_counts(events_df, languages_df)
    )
    assert daily_counts[0][2:] == pytest.approx((300_000, 300_000), rel=0.05)
    assert (
        collect_sorted_rows(
            estimates.estimate_daily_language_counts(
                events_df.union(events_df), languages_df
            )
        )
        == daily_counts
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    sql = """
        SELECT DISTINCT actor_id, created_at, month_start FROM flat_events
        WHERE type = 'PushEvent' AND actor_id IS NOT NULL AND created_at IS NOT NULL
    """
    gaps = defaultdict(list)
    for (prev_actor, prev_pushed_at, _), (actor, pushed_at, month) in pairwise(
        run_reference_query(any_dir, sql)
    ):
        if actor == prev_actor:
            gaps[month].append((pushed_at - prev_pushed_at).total_seconds())
    actual = collect_sorted_rows(queries.approx_push_gap_quantiles(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(
        (month, len(gaps[month])) for month in gaps
    )
    for month, n, *quantiles in actual:
        sorted_gaps = sorted(gaps[month])
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert sorted_gaps[min_rank - 1] <= value <= sorted_gaps[max_rank - 1]


@pytest.mark.parametrize("dataset", ["large_dir", "awkward_dir", "empty_dir"])
def test_heavy_hitters_have_no_false_negatives_and_stay_within_error_bounds(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    sql = "SELECT month_start, repo_id, actor_id FROM flat_events WHERE created_at IS NOT NULL"
    rows = run_reference_query(data_dir, sql)
    monthly_totals = Counter(row[0] for row in rows)
    exact_counts = Counter(
        (month, entity_type, entity_id)
        for month, *entity_ids in rows
        for entity_type, entity_id in zip(("repo", "actor"), entity_ids, strict=True)
        if entity_id is not None
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_heavy_hitters(spark, data_dir))
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.01 * monthly_totals[key[0]]
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        assert total == monthly_totals[key[0]]
        assert exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    repo_id = when(row_id % 100 == 0, -1).when(row_id % 250 == 1, -2).otherwise(row_id)
    events_df = spark.range(200_000).select(
        current_timestamp().alias("created_at"),
        lit(date(2020, 1, 1)).alias("event_date"),
        repo_id.alias("repo_id"),
        lit(None).cast("long").alias("actor_id"),
    )
    (heavy_hitter,) = estimates.find_heavy_hitters(events_df).collect()
    assert heavy_hitter.entity_id == -1 and heavy_hitter.est_rows == pytest.approx(
        2000, abs=1000
    )
