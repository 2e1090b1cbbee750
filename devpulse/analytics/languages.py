"""Activity reports by language. `languages` is the exploded snapshot or the stored language table."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from devpulse.functions.columns import all_not_null, latest_value
from devpulse.operators.events import filter_by_event_types, filter_by_date_range
from devpulse.operators.joins import skew_join
from devpulse.operators.languages import (
    inner_join_languages,
    get_language_sizes,
    get_distinct_repo_languages,
)
from devpulse.operators.ranking import top_k_per_group
from devpulse.operators.tallies import count_distinct_events, preaggregate_events
from devpulse.sources.schemas import CONTRIBUTION_TYPES
from devpulse.sources.workspace import materialize

# Use 52 whole weeks to keep weekdays aligned in year-over-year comparisons.
_YEAR = timedelta(weeks=52)


def compare_year_over_year(
    events: DataFrame, languages: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Compare weekly active repositories per language with the same week a year earlier."""
    if first_week.weekday() or last_week.weekday():
        raise ValueError("Weeks are given by their Monday")

    def get_weekly_activity(offset: timedelta, is_prior: bool) -> DataFrame:
        period_events = filter_by_date_range(
            events, first_week - offset, last_week + timedelta(days=6) - offset
        )
        week = date_add(trunc("event_date", "week"), offset.days).alias("week_start")
        return period_events.select(
            week, lit(is_prior).alias("is_prior"), "repo_name", "repo_id"
        )

    activity = get_weekly_activity(timedelta(0), False).unionByName(
        get_weekly_activity(_YEAR, True)
    )
    return (
        inner_join_languages(
            activity.filter(all_not_null("repo_id")).distinct(), languages
        )
        .drop("repo_name")
        .distinct()
        .groupBy("week_start", "language_name")
        .agg(
            count_if(~col("is_prior")).alias("active_repos"),
            count_if("is_prior").alias("prior_repos"),
        )
        .withColumn("ratio", try_divide("active_repos", "prior_repos"))
    )


def compute_monthly_adoption(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Count each language's first-time actors per month, split into new and existing contributors."""
    contributions = filter_by_event_types(events, *CONTRIBUTION_TYPES).filter(
        all_not_null("created_at", "actor_id")
    )
    usage = inner_join_languages(
        contributions.select(_month_start(), "actor_id", "repo_name").distinct(),
        languages,
    )

    def is_first_month_of(*keys: str) -> Column:
        return col("month_start") == F.min("month_start").over(
            Window.partitionBy(*keys)
        )

    return (
        usage.drop("repo_name")
        .distinct()
        .withColumn("newcomer", is_first_month_of("actor_id"))
        .withColumn("first_time", is_first_month_of("actor_id", "language_name"))
        .groupBy("month_start", "language_name")
        .agg(
            count("*").alias("active_actors"),
            count_if("first_time").alias("first_time_actors"),
            count_if("newcomer").alias("newcomers"),
        )
        .withColumn("branching_out", col("first_time_actors") - col("newcomers"))
    )


def compute_language_transitions(
    events: DataFrame, languages: DataFrame, split_date: date
) -> DataFrame:
    """Count actors by their primary language (most contributions) before and after the split date."""
    contributions = filter_by_event_types(events, *CONTRIBUTION_TYPES).filter(
        all_not_null("id", "created_at", "actor_id")
    )
    is_after = (col("event_date") >= split_date).alias("is_after")
    event_counts = (
        inner_join_languages(
            preaggregate_events(
                contributions.select("id", "actor_id", is_after, "repo_name")
            ),
            languages,
        )
        .groupBy("actor_id", "is_after", "language_name")
        .agg(count_distinct_events().alias("n_events"))
    )

    def get_primary_language(in_period: Column) -> Column:
        sort_key = struct(-col("n_events"), "language_name")
        return F.min(when(in_period, sort_key))["language_name"]

    keys = ["language_before", "language_after"]
    primary_languages = event_counts.groupBy("actor_id").agg(
        get_primary_language(~col("is_after")).alias("language_before"),
        get_primary_language(col("is_after")).alias("language_after"),
    )
    transitions = (
        primary_languages.filter(all_not_null(*keys))
        .groupBy(keys)
        .agg(count("*").alias("n_actors"))
    )
    source_total = F.sum("n_actors").over(Window.partitionBy("language_before"))
    return transitions.withColumn("share", col("n_actors") / source_total)


def compute_share_by_bytes(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute monthly language shares, counting each active repository name once, split by bytes."""
    n_bytes = col("bytes").cast("double")
    weight = n_bytes / F.sum(n_bytes).over(Window.partitionBy("repo_name"))
    weights = (
        get_language_sizes(snapshot).filter(n_bytes > 0).withColumn("weight", weight)
    )
    active_repos = (
        events.filter(all_not_null("created_at"))
        .select(_month_start(), "repo_name")
        .distinct()
    )
    month_total = F.sum("weighted_repos").over(Window.partitionBy("month_start"))
    return (
        active_repos.join(weights, "repo_name")
        .groupBy("month_start", "language_name")
        .agg(count("*").alias("n_repos"), F.sum("weight").alias("weighted_repos"))
        .withColumn("share", col("weighted_repos") / month_total)
    )


def build_rename_aware_fact(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Build the daily language fact with repository counts matched both by name and by id.

    Matching by id tracks repositories across renames: on every date, a repository is assigned the
    languages of its latest name that appears in `languages`.
    """
    daily_repos = materialize(
        events.filter(all_not_null("created_at", "repo_id"))
        .groupBy(col("event_date").alias("report_date"), "repo_id", "repo_name")
        .agg(F.max("created_at").alias("last_at"))
    )
    known_names = get_distinct_repo_languages(languages).select("repo_name").distinct()
    latest_names = (
        skew_join(daily_repos, known_names, "repo_name", "left_semi")
        .groupBy("repo_id")
        .agg(latest_value("repo_name", "last_at").alias("repo_name"))
    )
    resolved_repos = skew_join(daily_repos.drop("repo_name"), latest_names, "repo_id")

    def count_repos(df: DataFrame, output_col: str) -> DataFrame:
        grouped = inner_join_languages(df, languages).groupBy(
            "report_date", "language_name"
        )
        return grouped.agg(count_distinct("repo_id").alias(output_col))

    by_id = count_repos(resolved_repos, "by_id_repos")
    by_name = count_repos(daily_repos, "by_name_repos")
    return by_id.join(by_name, ["report_date", "language_name"], "full").fillna(0)


def get_top_repositories(
    events: DataFrame, languages: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` repositories per month and language, by actor count, then event count."""
    valid_events = events.filter(all_not_null("created_at", "repo_id"))
    preaggregated = preaggregate_events(
        valid_events.select("id", _month_start(), "repo_id", "actor_id", "repo_name")
    )
    repo_counts = (
        inner_join_languages(preaggregated, languages)
        .groupBy("month_start", "language_name", "repo_id")
        .agg(
            count_distinct("actor_id").alias("n_actors"),
            count_distinct_events().alias("n_events"),
        )
    )
    order_by = [desc("n_actors"), desc("n_events"), asc("repo_id")]
    top_repos = materialize(
        top_k_per_group(
            repo_counts, ["month_start", "language_name"], order_by, k, "repo_rank"
        )
    )
    # Look up names only for the top repositories: a string aggregate would sort all pre-aggregated rows.
    named_repos = preaggregated.join(top_repos, ["month_start", "repo_id"]).select(
        *top_repos.columns, "repo_name"
    )
    return (
        named_repos.distinct()
        .join(get_distinct_repo_languages(languages), ["repo_name", "language_name"])
        .groupBy("month_start", "language_name", "repo_rank", "repo_id")
        .agg(
            *(F.min(name).alias(name) for name in ("repo_name", "n_actors", "n_events"))
        )
    )


def compute_co_occurrence(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for language pairs in active repositories.

    Repository names are first counted by language set, so pairs are generated once per distinct
    set rather than once per repository. Set size is bounded by the number of languages.
    """
    active_repos = events.select("repo_name").distinct()
    language_sets = materialize(
        get_distinct_repo_languages(languages)
        .join(active_repos, "repo_name", "left_semi")
        .groupBy("repo_name")
        .agg(sort_array(collect_set("language_name")).alias("members"))
        .groupBy("members")
        .count()
    )
    exploded = language_sets.select(
        "*", posexplode("members").alias("position", "language_a")
    )
    language_counts = exploded.groupBy("language_a").agg(
        F.sum("count").alias("repos_a")
    )
    remaining_languages = F.slice("members", col("position") + 2, size("members"))
    pair_counts = (
        exploded.withColumn("language_b", explode(remaining_languages))
        .groupBy("language_a", "language_b")
        .agg(F.sum("count").alias("repos_both"))
    )
    total_repos = language_sets.agg(F.sum("count")).scalar()
    lift = col("repos_both") / col("repos_a") * total_repos / col("repos_b")
    return (
        pair_counts.join(language_counts, "language_a")
        .join(language_counts.toDF("language_b", "repos_b"), "language_b")
        .select(*pair_counts.columns, "repos_a", "repos_b", lift.alias("lift"))
    )


def _month_start() -> Column:
    return trunc("event_date", "month").alias("month_start")
