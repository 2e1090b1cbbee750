"""Entry points that run each activity report on a dataset directory using the study's dates."""

from pyspark.sql import DataFrame, SparkSession

from devpulse import study
from devpulse.analytics import (
    actors,
    collaboration,
    estimates,
    languages,
    periods,
    repositories,
    rollup,
    volumes,
)
from devpulse.inputs import read_events, read_events_and_languages
from devpulse.operators.facts import daily_activity, daily_language_activity
from devpulse.operators.languages import left_join_languages
from devpulse.sources.dataset import Dataset
from devpulse.sources.workspace import Workspace


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily activity before and after the split date."""
    activity_fact = daily_activity(read_events(spark, data_dir))
    return periods.compare_daily_activity(activity_fact, study.SPLIT_DATE)


def rank_language_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank languages by their gain in active repositories after the split date."""
    events, repo_languages = read_events_and_languages(spark, data_dir)
    facts = daily_language_activity(events, repo_languages), daily_activity(events)
    return periods.rank_languages(*facts, study.SPLIT_DATE)


def weekday_hour_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare human activity by hour of week before and after the split date."""
    return periods.compare_hour_of_week_shares(
        read_events(spark, data_dir), study.SPLIT_DATE
    )


def activity_change_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in activity by actor kind, ownership and event type."""
    return periods.compare_by_segment(read_events(spark, data_dir), study.SPLIT_DATE)


def actor_activity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each actor's activity before and after the split date."""
    return periods.compare_by_actor(read_events(spark, data_dir), study.SPLIT_DATE)


def weekly_actor_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned actors per week."""
    return actors.compute_weekly_growth_accounting(read_events(spark, data_dir))


def actor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for monthly cohorts of human actors."""
    return actors.compute_cohort_retention(read_events(spark, data_dir))


def actor_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each actor's events into sessions."""
    return actors.sessionize_events(read_events(spark, data_dir))


def repo_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name history of each repository."""
    return repositories.build_name_history(read_events(spark, data_dir))


def branch_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's lifetime from creation to deletion."""
    return repositories.compute_branch_lifetimes(read_events(spark, data_dir))


def rolling_active_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active repositories over trailing 1-, 7- and 28-day windows for each day."""
    return repositories.count_rolling_active_repos(read_events(spark, data_dir))


def new_repo_first_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new repositories that receive a push and measure the time to first push."""
    return repositories.compute_time_to_first_push(read_events(spark, data_dir))


def pull_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pull request outcomes and median time to close by month."""
    return collaboration.summarize_pull_request_outcomes(read_events(spark, data_dir))


def repo_bus_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bus factor of each repository."""
    return collaboration.compute_bus_factors(read_events(spark, data_dir))


def onlooker_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate from watching or forking a repository to contributing to it."""
    return collaboration.compute_contributor_conversion(read_events(spark, data_dir))


def create_kinds_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories, branches and tags created per day."""
    return volumes.count_creates_by_ref_type(read_events(spark, data_dir))


def push_commits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pushes and commits per day."""
    return volumes.count_pushes_and_commits(read_events(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose volume suggests a duplicate load, an outage or a spike."""
    return volumes.detect_volume_anomalies(
        read_events(spark, data_dir), study.FIRST_DAY, study.LAST_DAY
    )


def events_with_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join events to their repository's languages."""
    events, repo_languages = read_events_and_languages(spark, data_dir)
    return left_join_languages(
        events.select("id", "created_at", "repo_name", "repo_id"), repo_languages
    )


def language_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare language activity year over year to account for seasonality."""
    week_range = study.COMPARISON_FIRST_WEEK, study.COMPARISON_LAST_WEEK
    return languages.compare_year_over_year(
        *read_events_and_languages(spark, data_dir), *week_range
    )


def language_adoption_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actors adopting each language per month."""
    return languages.compute_monthly_adoption(
        *read_events_and_languages(spark, data_dir)
    )


def language_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actor transitions between primary languages across the split date."""
    return languages.compute_language_transitions(
        *read_events_and_languages(spark, data_dir), study.SPLIT_DATE
    )


def language_share_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's monthly share of active repositories, apportioned by bytes."""
    snapshot = Dataset(spark, data_dir).repo_languages
    return languages.compute_share_by_bytes(read_events(spark, data_dir), snapshot)


def language_fact_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare name-based and rename-aware language counts to show what joining on name misses."""
    return languages.build_rename_aware_fact(
        *read_events_and_languages(spark, data_dir)
    )


def top_repos_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories per month and language."""
    return languages.get_top_repositories(*read_events_and_languages(spark, data_dir))


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find languages that co-occur in repositories and therefore have correlated activity."""
    return languages.compute_co_occurrence(*read_events_and_languages(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard rollup of exact counts by month, quarter and year."""
    return rollup.rollup_activity(*read_events_and_languages(spark, data_dir))


def approx_daily_language_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily repository and actor counts per language, at lower cost than the exact fact."""
    return estimates.estimate_daily_language_counts(
        *read_events_and_languages(spark, data_dir)
    )


def approx_repos_from_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per language and merge them into weekly, monthly and yearly estimates."""
    table = estimates.get_sketch_table(
        spark, Workspace(spark, "summaries") / "daily_repos"
    )
    table.overwrite(
        estimates.build_daily_repo_sketches(*read_events_and_languages(spark, data_dir))
    )
    return estimates.estimate_repos_by_period(table.read())


def approx_period_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the actors per language who were active both before and after the split date."""
    return estimates.estimate_period_overlap(
        *read_events_and_languages(spark, data_dir), study.SPLIT_DATE
    )


def approx_push_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the time between an actor's pushes."""
    return estimates.estimate_push_gap_quantiles(read_events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the repositories and actors that account for a large share of each month's rows."""
    return estimates.find_heavy_hitters(read_events(spark, data_dir))
