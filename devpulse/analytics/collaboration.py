"""Collaboration metrics: pull request outcomes, bus factor and contributor conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

from devpulse.functions import payloads
from devpulse.functions.columns import all_not_null, evaluate_once
from devpulse.functions.dates import SECONDS_PER_HOUR, micros_between, utc_month
from devpulse.operators.bots import filter_human_events, filter_contributions
from devpulse.operators.events import filter_by_event_types
from devpulse.operators.joins import skew_join
from devpulse.operators.medians import median_seconds
from devpulse.sources.schemas import (
    CONTRIBUTION_TYPES,
    INTEREST_TYPES,
    PULL_REQUEST_EVENT,
)
from devpulse.sources.workspace import materialize


def summarize_pull_request_outcomes(events: DataFrame) -> DataFrame:
    """Summarize pull request outcomes and median time to close, by month opened.

    Pull requests are keyed by repository id and number. Time to close runs from the first open
    event to the first close event at or after it. A pull request counts as merged if any close
    event at or after that opening is marked as merged.
    """
    pr_key = ["repo_id", "number"]
    created_at = col("created_at")
    pr_events = materialize(
        filter_by_event_types(events, PULL_REQUEST_EVENT)
        .filter(all_not_null("repo_id", "created_at"))
        .select(
            "repo_id",
            created_at,
            evaluate_once(payloads.pull_request("payload")).alias("step"),
        )
        .select(
            "repo_id",
            created_at,
            "step.number",
            "step.action",
            "step.pull_request.merged",
        )
        .filter(all_not_null("number"))
    )
    open_events, close_events = (
        pr_events.filter(col("action") == action) for action in ("opened", "closed")
    )
    opened_prs = open_events.groupBy(pr_key).agg(F.min(created_at).alias("opened_at"))
    month = utc_month("opened_at").alias("month_start")
    closed_prs = materialize(
        skew_join(close_events, opened_prs, pr_key)
        .filter(created_at >= col("opened_at"))
        .groupBy(*pr_key, month)
        .agg(
            F.min(micros_between("opened_at", created_at)).alias("wait"),
            F.max("merged").alias("merged"),
        )
    )
    closed_counts = closed_prs.groupBy("month_start").agg(
        count("*").alias("n_decided"), count_if("merged").alias("n_merged")
    )
    opened_counts = opened_prs.groupBy(month).agg(count("*").alias("n_opened"))
    monthly_counts = opened_counts.join(closed_counts, "month_start", "left").fillna(0)
    medians = median_seconds(closed_prs, "month_start", "wait")
    return monthly_counts.join(medians, "month_start", "left").select(
        "month_start",
        "n_opened",
        "n_merged",
        (col("n_decided") - col("n_merged")).alias("n_rejected"),
        (col("n_opened") - col("n_decided")).alias("n_open"),
        (col("median_seconds") / SECONDS_PER_HOUR).alias("median_hours_to_close"),
    )


def compute_bus_factors(events: DataFrame) -> DataFrame:
    """Compute the fewest contributors accounting for over half of each repository's contributions.

    Contributors are first grouped by event count. A repository with n events has at most about
    sqrt(2n) such groups, so sorting is cheap even for the largest repositories.
    """
    by_contributor = (
        filter_contributions(events)
        .filter(all_not_null("id"))
        .groupBy("repo_id", "actor_id")
    )
    histogram = (
        by_contributor.agg(count_distinct("id").alias("each"))
        .groupBy("repo_id", "each")
        .count()
    )
    events_per_actor = col("each")
    n_actors = col("count")
    repo_window = Window.partitionBy("repo_id")
    n_events = events_per_actor * n_actors
    preceding_total = (
        F.sum(n_events).over(repo_window.orderBy(events_per_actor.desc())) - n_events
    )
    events_to_majority = (
        shiftright(F.sum(n_events).over(repo_window), 1) + 1 - preceding_total
    )
    actors_needed = greatest(
        least(ceil(events_to_majority / events_per_actor), n_actors), lit(0)
    )
    return (
        histogram.withColumn("needed", actors_needed)
        .groupBy("repo_id")
        .agg(
            F.sum(n_actors).alias("n_contributors"),
            F.sum(n_events).alias("n_events"),
            F.sum("needed").alias("bus_factor"),
            (F.max(events_per_actor) / F.sum(n_events)).alias("top_share"),
        )
    )


def compute_contributor_conversion(events: DataFrame) -> DataFrame:
    """Compute the conversion rate from watching or forking to contributing, by month of first interest.

    Counts (human actor, repository) pairs with no contribution at or before their first watch or
    fork. A contribution here is a create, push or pull request event.
    """
    conversion_types = (*CONTRIBUTION_TYPES, PULL_REQUEST_EVENT)
    is_interest_event = col("type").isin(*INTEREST_TYPES)
    created_at = col("created_at")
    first_event_times = (
        filter_by_event_types(
            filter_human_events(events), *INTEREST_TYPES, *conversion_types
        )
        .filter(all_not_null("repo_id", "created_at"))
        .groupBy("actor_id", "repo_id")
        .agg(
            F.min(when(is_interest_event, created_at)).alias("noticed_at"),
            F.min(when(~is_interest_event, created_at)).alias("worked_at"),
        )
    )
    is_interest_first = coalesce(
        col("noticed_at") < col("worked_at"), all_not_null("noticed_at")
    )
    return (
        first_event_times.filter(is_interest_first)
        .groupBy(utc_month("noticed_at").alias("month_start"))
        .agg(count("*").alias("n_onlookers"), count("worked_at").alias("n_joined"))
        .withColumn("conversion", col("n_joined") / col("n_onlookers"))
    )
