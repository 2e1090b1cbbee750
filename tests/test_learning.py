"""Test fitted models against NumPy reference results and for accuracy on held-out data."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from devpulse import study
from devpulse.functions.dates import date_range
from devpulse.inputs import read_events
from devpulse.learning import automation, language_series, queries, rhythms, survival
from devpulse.operators.events import get_repo_creation_times
from tests.builders import make_event, make_flattened_events_df, make_df
from tests.comparing import run_reference_query, collect_sorted_rows

TIME_SERIES_SCHEMA = "language_name string, report_date date, repos long"


def get_daily_counts(data_dir: str) -> dict[str, dict[date, int]]:
    counts = defaultdict(dict)
    for language, day, repo_count in run_reference_query(
        data_dir, "SELECT * FROM daily_language_series"
    ):
        counts[language][day] = repo_count
    return counts


def compute_roc_auc(labels: list[bool], scores: list[float]) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_level_shifts_match_numpy_least_squares(spark, any_dir):
    counts = get_daily_counts(any_dir)
    result_rows = collect_sorted_rows(queries.language_level_shift(spark, any_dir))
    assert [row[0] for row in result_rows] == sorted(counts)
    for language, *estimates in result_rows:
        y = np.array(list(counts[language].values()))
        x = np.array(
            [
                (
                    1.0,
                    (day - study.FIRST_DAY).days,
                    day.weekday() >= 5,
                    day >= study.SPLIT_DATE,
                )
                for day in counts[language]
            ]
        )
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(x, y)
        standard_error = np.sqrt(
            residual_sum_squares / (len(y) - 4) * np.linalg.inv(x.T @ x)[3, 3]
        )
        assert estimates == pytest.approx(
            [*coefficients, standard_error], rel=1e-7, abs=1e-9
        )


def test_perfect_fit_is_exact_and_underdetermined_fit_is_null(spark):
    days = date_range(date(2020, 3, 1), date(2020, 3, 21))
    days_by_case = {
        "four days": days[7:11],
        "no after": days[:10],
        "no weekends": [day for day in days if day.weekday() < 5],
        "perfect": days,
    }
    rows = [
        (name, day, 9 if day >= study.SPLIT_DATE else 2)
        for name in days_by_case
        for day in days_by_case[name]
    ]
    fits_df = language_series.fit_level_shifts(
        make_df(spark, rows, TIME_SERIES_SCHEMA), days[0], study.SPLIT_DATE
    )
    *underdetermined_fits, perfect_fit = collect_sorted_rows(fits_df)
    assert [row[1:] for row in underdetermined_fits] == [(None,) * 5] * 3
    assert perfect_fit[1:] == (pytest.approx(2), 0, 0, pytest.approx(7), 0)


def test_change_point_detection_finds_step_and_breaks_ties_by_earliest_date(spark):
    days = date_range(date(2020, 1, 1), date(2020, 1, 9))
    series = {
        "flat": [3] * 9,
        "hump": [0, 0, 0, 1, 1, 1, 0, 0, 0],
        "short": [0, 5, 9],
        "step": [10**9] * 5 + [10**9 + 1] * 4,
    }
    rows = [
        (name, days[i], count)
        for name in series
        for i, count in enumerate(series[name])
    ]
    change_points_df = language_series.detect_change_points(
        make_df(spark, rows, TIME_SERIES_SCHEMA), min_days=2
    )
    expected = [("flat", days[2]), ("hump", days[3]), ("step", days[5])]
    assert (
        collect_sorted_rows(change_points_df.select("language_name", "change_date"))
        == expected
    )


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(spark, any_dir):
    counts = get_daily_counts(any_dir)
    training_days = date_range(
        study.FIRST_DAY, study.FORECAST_FIRST_DAY - timedelta(days=1)
    )
    horizon = date_range(study.FORECAST_FIRST_DAY, study.FORECAST_LAST_DAY)
    training_languages = sorted(
        language for language in counts if any(map(counts[language].get, training_days))
    )
    forecasts = collect_sorted_rows(queries.forecast_language_baseline(spark, any_dir))
    assert [row[:2] for row in forecasts] == [
        (language, day) for language in training_languages for day in horizon
    ]

    forecast_sse = baseline_sse = 0
    for language, day, phase, actual, predicted in forecasts:
        assert actual == counts[language].get(day, 0) and 0 <= predicted < np.inf
        assert phase == ("check" if day < study.SPLIT_DATE else "after")
        if phase == "check":
            same_weekday_counts = [
                counts[language].get(d, 0)
                for d in training_days
                if d.weekday() == day.weekday()
            ]
            forecast_sse += (actual - predicted) ** 2
            baseline_sse += (actual - np.mean(same_weekday_counts)) ** 2
    assert forecast_sse <= 1.25 * baseline_sse


def test_forecast_extrapolates_linear_trend_without_data_leakage(spark):
    days = date_range(date(2019, 1, 1), date(2019, 12, 31))
    trend_counts = [100 + i + 30 * (day.weekday() < 5) for i, day in enumerate(days)]
    rows = [
        ("Go", day, count)
        for day, count in zip(days, trend_counts[:300] + [10**6] * 65, strict=True)
    ]
    fact_df = make_df(spark, rows, TIME_SERIES_SCHEMA).withColumnRenamed(
        "repos", "active_repos_number"
    )
    forecast_df = language_series.forecast_baseline(
        fact_df, days[0], days[300], days[-1], days[330]
    )
    assert [row[-1] for row in collect_sorted_rows(forecast_df)] == pytest.approx(
        trend_counts[300:]
    )


def compute_k_means_cost(points: np.ndarray, k: int, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, k, replace=False)
    cost = np.inf
    while True:
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        if squared_distances.min(axis=1).sum() >= cost:
            return cost
        assignments, cost = (
            squared_distances.argmin(axis=1),
            squared_distances.min(axis=1).sum(),
        )
        centroids = np.array(
            [points[assignments == c].mean(axis=0) for c in np.unique(assignments)]
        )


def test_clusters_are_compact_and_deterministic(spark, sample_dir, tmp_path):
    sql = """
        SELECT actor_id, hour(created_at), count(DISTINCT created_at) FROM flat_events
        WHERE actor_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
    """
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for actor, hour, count in run_reference_query(sample_dir, sql):
        hourly_counts[actor][hour] = count
    assignments = collect_sorted_rows(queries.cluster_actor_rhythms(spark, sample_dir))
    assert [row[:2] for row in assignments] == [
        (actor, counts.sum())
        for actor, counts in hourly_counts.items()
        if counts.sum() >= 20
    ]

    points = np.array(
        [hourly_counts[actor] / total for actor, total, *_ in assignments]
    )
    clusters, distances = (np.array([row[i] for row in assignments]) for i in (2, 3))
    means = np.array([points[clusters == cluster].mean(axis=0) for cluster in range(6)])
    assert distances == pytest.approx(np.linalg.norm(points - means[clusters], axis=1))
    assert (distances**2).sum() <= 1.25 * min(
        compute_k_means_cost(points, 6, seed) for seed in range(10)
    )

    events_df = read_events(spark, sample_dir)
    centroid_table = rhythms.get_centroid_table(spark, str(tmp_path))
    assert (
        collect_sorted_rows(
            rhythms.cluster_rhythms(
                events_df.union(events_df).repartition(5), centroid_table
            )
        )
        == assignments
    )
    assert np.array(
        [row[2] for row in collect_sorted_rows(centroid_table.read())]
    ) == pytest.approx(means)


def test_every_k_means_run_converges_before_max_iterations(
    spark, large_dir, monkeypatch
):
    original_fit, models = rhythms.KMeans.fit, []

    def recording_fit(estimator, features_df):
        model = original_fit(estimator, features_df)
        models.append(model)
        return model

    monkeypatch.setattr(rhythms.KMeans, "fit", recording_fit)
    queries.cluster_actor_rhythms(spark, large_dir)
    assert [model.summary.numIter < model.getMaxIter() for model in models] == [
        True
    ] * 3


@pytest.mark.parametrize("n_profiles", [0, 1, 3, 6])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, tmp_path, n_profiles):
    # Skew the data towards the first profile so random initialization tends to miss the others.
    hours = [hour for hour in range(n_profiles) for _ in range(1 if hour else 200)]
    rows = [
        make_event(0, f"2020-01-01T{hour:02d}:00", actor=actor)
        for actor, hour in enumerate(hours)
    ]
    centroid_table = rhythms.get_centroid_table(spark, str(tmp_path))
    assignments = rhythms.cluster_rhythms(
        make_flattened_events_df(spark, rows), centroid_table, min_instants=1
    ).collect()
    assert {row.cluster for row in assignments} == set(range(n_profiles))
    assert all(row.distance == 0 for row in assignments)


def test_predicts_survival_for_repos_created_after_training_period(spark, large_dir):
    sql = """
        SELECT repo_id, born_at, count(*) FILTER (
            type = 'PushEvent' AND created_at >= born_at + INTERVAL 30 DAY
            AND created_at < born_at + INTERVAL 90 DAY
        ) > 0
        FROM flat_events JOIN (
            SELECT repo_id, min(created_at) AS born_at FROM flat_events
            WHERE type = 'CreateEvent' AND (document ->> '$.ref_type') = 'repository' GROUP BY ALL
        ) USING (repo_id)
        WHERE born_at::DATE BETWEEN '2019-12-01' AND '2020-02-29' GROUP BY ALL
    """
    predictions = collect_sorted_rows(queries.predict_repo_survival(spark, large_dir))
    assert [row[:3] for row in predictions] == run_reference_query(large_dir, sql)
    *_, labels, scores = zip(*predictions, strict=True)
    assert 0 <= min(scores) and max(scores) <= 1
    assert compute_roc_auc(labels, scores) >= 0.65
    assert (
        collect_sorted_rows(queries.predict_repo_survival(spark, large_dir))
        == predictions
    )


def test_survival_features_use_only_first_week_events(spark):
    push_dates = {1: "2020-01-08", 2: "2020-01-31", 3: "2020-03-31"}
    create_events = [
        make_event(0, "2020-01-01", repo=repo, payload={"ref_type": "repository"})
        for repo in push_dates
    ]
    events_df = make_flattened_events_df(
        spark,
        create_events
        + [
            make_event(0, push_dates[repo], "PushEvent", repo, actor=9)
            for repo in push_dates
        ],
    )
    feature_rows = collect_sorted_rows(
        survival.build_first_week_features(
            events_df, get_repo_creation_times(events_df)
        )
    )
    assert [row[2] for row in feature_rows] == [False, True, False]
    assert len({row[3:] for row in feature_rows}) == 1


def test_out_of_fold_scores_separate_bots_from_humans(spark, large_dir):
    sql = """
        SELECT actor_id, count(DISTINCT id) AS n, actor_id IN (SELECT * FROM bots) FROM flat_events
        WHERE actor_id IS NOT NULL GROUP BY actor_id HAVING n >= 10
    """
    predictions = collect_sorted_rows(queries.score_automated_actors(spark, large_dir))
    assert [row[:3] for row in predictions] == run_reference_query(large_dir, sql)
    *_, labels, scores = zip(*predictions, strict=True)
    assert compute_roc_auc(labels, scores) >= 0.8

    shifted_ids_df = read_events(spark, large_dir).withColumn(
        "actor_id", col("actor_id") + 1
    )
    assert (
        tuple(
            row[3]
            for row in collect_sorted_rows(
                automation.compute_automation_scores(shifted_ids_df)
            )
        )
        == scores
    )


@pytest.mark.parametrize("n_bots", [0, 1])
def test_scores_every_actor_with_few_or_no_positive_labels(spark, n_bots):
    rng = Random(0)
    logins = ["ci[bot]"] * n_bots + ["someone"] * (8 - n_bots)
    rows = [
        make_event(
            event_id,
            f"2020-01-0{rng.randint(1, 9)}" if actor else None,
            actor=actor,
            login=login,
        )
        for actor, login in enumerate(logins)
        for event_id in range(10)
    ]
    scores = [
        row.score
        for row in automation.compute_automation_scores(
            make_flattened_events_df(spark, rows)
        ).collect()
    ]
    assert len(scores) == 8 and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    "query", [queries.predict_repo_survival, queries.score_automated_actors]
)
def test_classifiers_handle_edge_cases_and_empty_input(
    spark, awkward_dir, empty_dir, query
):
    assert all(0 <= row.score <= 1 for row in query(spark, awkward_dir).collect())
    assert query(spark, empty_dir).isEmpty()
