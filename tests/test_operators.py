"""Check the skew-resistant operators against naive reference implementations."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise
from random import Random
from statistics import median

import pytest

from devpulse.analytics.actors import sessionize_events
from devpulse.operators import sequences
from devpulse.operators.joins import skew_join, not_yet_in
from devpulse.operators.medians import exact_median
from devpulse.operators.ranking import min_row_per_key
from devpulse.operators.tallies import count_distinct_events, preaggregate_events
from tests.builders import make_df
from tests.comparing import collect_sorted_rows

parametrize_seeds = pytest.mark.parametrize("seed", range(2))


def generate_time_series_rows(seed: int) -> list[tuple[int, datetime, str]]:
    """Generate rows near time bucket boundaries on both sides of the epoch, skewed toward key 0."""
    rng = Random(seed)

    def random_timestamp() -> datetime:
        jitter = timedelta(microseconds=rng.choice((-1, 0, 0, 1)))
        return (
            datetime(1970, 1, 1) + timedelta(minutes=10 * rng.randint(-90, 90)) + jitter
        )

    return [
        (rng.choice((0, 0, 0, 1, 2)), random_timestamp(), rng.choice("aaab"))
        for _ in range(500)
    ]


def make_time_series_df(spark, rows):
    return make_df(spark, rows, "key long, at timestamp, value string")


@parametrize_seeds
def test_sessions_split_only_when_gap_is_exceeded(spark, seed):
    rows = generate_time_series_rows(seed)
    gap = timedelta(minutes=30)
    expected = []
    for key, ts, value in sorted(rows):
        same_session = (
            expected and expected[-1][0] == key and ts - expected[-1][1] <= gap
        )
        expected.append((key, ts, value, expected[-1][3] if same_session else ts))
    result_df = sequences.with_session_start(
        make_time_series_df(spark, rows), "key", "at", gap
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize(
    "busy_above", [0, 400, 2000], ids=["all busy", "one busy", "none busy"]
)
def test_sessionize_ignores_nulls_and_duplicates_at_any_skew_threshold(
    spark, busy_above
):
    rng = Random(0)
    gap = timedelta(minutes=30)
    sessions = []
    ids = [None, "", *"abcdefg"]
    repos = [None, 1, 2, 3]
    rows = [
        (key, ts, rng.choice(ids), rng.choice(repos))
        for key, ts, _ in generate_time_series_rows(0)
    ]
    rows.append((3, datetime(2020, 1, 1), None, None))
    for row in sorted(rows, key=lambda row: row[:2]):
        if (
            not sessions
            or sessions[-1][-1][0] != row[0]
            or row[1] - sessions[-1][-1][1] > gap
        ):
            sessions.append([])
        sessions[-1].append(row)
    expected = [
        (
            actors[0],
            min(times),
            max(times),
            *(len(set(values) - {None}) for values in id_columns),
        )
        for actors, times, *id_columns in (
            zip(*session, strict=True) for session in sessions
        )
    ]
    incomplete_rows = [
        (None, datetime(1970, 1, 1), "x", 9),
        (0, None, "y", 9),
        (4, None, "z", 9),
    ]
    schema = "actor_id long, created_at timestamp, id string, repo_id long"
    events_df = make_df(spark, (rows + incomplete_rows) * 2, schema)
    assert (
        collect_sorted_rows(sessionize_events(events_df, gap, busy_above)) == expected
    )
    assert sessionize_events(events_df.limit(0), gap, busy_above).isEmpty()


@parametrize_seeds
def test_time_gaps_are_computed_within_and_across_buckets(spark, seed):
    rows = generate_time_series_rows(seed)
    adjacent_pairs = pairwise(sorted({row[:2] for row in rows}))
    expected = [
        (*b, (b[1] - a[1]).total_seconds()) for a, b in adjacent_pairs if a[0] == b[0]
    ]
    result_df = sequences.compute_time_gaps(
        make_time_series_df(spark, rows), "key", "at"
    )
    assert collect_sorted_rows(result_df) == expected


@parametrize_seeds
def test_value_history_collapses_consecutive_equal_values(spark, seed):
    rows = generate_time_series_rows(seed)
    values_by_key = defaultdict(dict)
    expected = []
    for key, ts, value in sorted(rows):
        values_by_key[key].setdefault(ts, value)
    for key, values_by_time in values_by_key.items():
        starts = [next(run) for _, run in groupby(values_by_time, values_by_time.get)]
        for version, (start, end) in enumerate(pairwise([*starts, None]), start=1):
            expected.append((key, version, values_by_time[start], start, end))
    result_df = sequences.build_value_history(
        make_time_series_df(spark, rows), "key", "at", "value"
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("bin_width", [1, 7, 1000])
def test_medians_are_exact_for_any_bin_width(spark, bin_width):
    rng = Random(bin_width)
    groups = {
        size: [rng.randint(-20, 40) for _ in range(size)] for size in range(1, 30)
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    result_df = exact_median(
        make_df(spark, rows, "key long, value long"), "key", "value", bin_width
    )
    assert collect_sorted_rows(result_df) == [
        (key, median(values)) for key, values in groups.items()
    ]


@parametrize_seeds
def test_preaggregation_preserves_distinct_counts_after_fan_out_join(spark, seed):
    rng, names = Random(seed), [*range(12), None]
    ids = [*map(str, range(150)), *[None] * 20]
    rows = [(rng.choice(ids), rng.choice(names)) for _ in range(200)] + [(None, 12)]
    tags = [(name, tag) for name in range(12) for tag in rng.sample("abcd", 2)] + [
        (12, "e")
    ]
    preaggregated_df = preaggregate_events(
        make_df(spark, rows * 2, "id string, name long")
    )
    tagged_df = preaggregated_df.join(
        make_df(spark, tags, "name long, tag string"), "name"
    )
    expected = [
        (tag, len({i for i, name in rows if i and (name, tag) in tags}))
        for tag in "abcde"
    ]
    assert (
        collect_sorted_rows(tagged_df.groupBy("tag").agg(count_distinct_events()))
        == expected
    )


def test_min_row_per_key_returns_whole_row_ordered_by_code_point_with_nulls_last(spark):
    rows = [
        (1, None, 0),
        (1, "\U0001f331", 1),
        (1, "～", 9),
        (1, "～", None),
        (2, None, None),
    ]
    result_df = min_row_per_key(
        make_df(spark, rows, "key long, text string, n long"), ["key"], ["text"]
    )
    assert collect_sorted_rows(result_df) == [(1, "～", 9), (2, None, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = make_df(spark, [(1, 1), (1, 1), (2, 2), (None, 3)], "key long, a long")
    right_df = make_df(spark, [(1, 4), (1, 5), (3, 6), (None, 7)], "key long, b long")
    assert collect_sorted_rows(
        skew_join(left_df, right_df, "key", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_batch_lookup_matches_ids_of_any_length(spark):
    existing_df = make_df(
        spark, [("9",), ("10",), ("10",), ("55",), (None,)], "id string"
    )
    batch_df = make_df(spark, [("9",), ("10",), ("100",)], "id string")
    assert collect_sorted_rows(not_yet_in(batch_df, existing_df, "id")) == [("100",)]
    assert not_yet_in(batch_df.limit(0), existing_df, "id").isEmpty()
