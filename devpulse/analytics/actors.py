"""Actor analytics: growth accounting, cohort retention and sessionization."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    months_between,
    sequence,
    size,
    trunc,
)

from devpulse.functions.columns import all_not_null, zero_if_null
from devpulse.operators.bots import filter_human_events
from devpulse.operators.calendars import fill_missing_days
from devpulse.operators.joins import skew_join
from devpulse.operators.sequences import sessionize_spans, with_session_start
from devpulse.sources.workspace import materialize

SESSION_GAP = timedelta(minutes=30)

# Maximum rows per actor (about 1 MB) to hold in a single task.
HOT_ACTOR_THRESHOLD = 10_000


def compute_weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained and returning actors per week, and those churned since the prior week."""
    week = trunc("event_date", "week").alias("week_start")
    actor_weeks = (
        events.filter(all_not_null("created_at", "actor_id"))
        .select("actor_id", week)
        .distinct()
    )
    previous_active_week = lag("week_start").over(
        Window.partitionBy("actor_id").orderBy("week_start")
    )
    gap_days = col("days_away")
    weekly_counts = materialize(
        actor_weeks.withColumn(
            "days_away", datediff("week_start", previous_active_week)
        )
        .groupBy("week_start")
        .agg(
            count("*").alias("active_actors"),
            count_if(gap_days.isNull()).alias("new_actors"),
            count_if(gap_days == 7).alias("staying_actors"),
            count_if(gap_days > 7).alias("returning_actors"),
        )
    )
    prior_week_counts = weekly_counts.select(
        date_add("week_start", 7).alias("week_start"),
        col("active_actors").alias("earlier"),
    )
    return (
        fill_missing_days(weekly_counts, "week_start", step_days=7)
        .join(prior_week_counts, "week_start", "left")
        .withColumn("lapsed_actors", zero_if_null("earlier") - col("staying_actors"))
        .drop("earlier")
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention of human actors, grouped into cohorts by first active month."""
    month = trunc("event_date", "month").alias("month")
    actor_months = (
        filter_human_events(events)
        .filter(all_not_null("created_at"))
        .select("actor_id", month)
        .distinct()
    )
    cohort_counts = materialize(
        actor_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("actor_id"))
        )
        .groupBy("cohort_month", "month")
        .count()
    )
    month_series = explode(
        sequence("cohort_month", "last_month", expr("interval 1 month"))
    )
    cohort_spine = (
        cohort_counts.filter(col("month") == col("cohort_month"))
        .withColumn("last_month", cohort_counts.agg(F.max("month")).scalar())
        .select(
            "cohort_month",
            col("count").alias("cohort_size"),
            month_series.alias("month"),
        )
    )
    return cohort_spine.join(cohort_counts, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.round(months_between("month", "cohort_month"))
        .cast("int")
        .alias("months_since"),
        "cohort_size",
        zero_if_null("count").alias("active_actors"),
        (zero_if_null("count") / col("cohort_size")).alias("retention"),
    )


def sessionize_events(
    events: DataFrame,
    max_gap: timedelta = SESSION_GAP,
    hot_actor_threshold: int = HOT_ACTOR_THRESHOLD,
) -> DataFrame:
    """Group each actor's events into sessions, splitting on gaps longer than `max_gap`.

    An actor's rows are normally shuffled once, then sessionized and aggregated in a single task.
    Only actors with more than `hot_actor_threshold` rows are distributed across multiple tasks,
    which requires several shuffles.
    """
    actor_counts = events.filter(all_not_null("actor_id")).groupBy("actor_id").count()
    hot_actors = materialize(
        actor_counts.filter(col("count") > hot_actor_threshold).select("actor_id")
    )
    valid_events = events.filter(all_not_null("created_at", "actor_id"))
    hot_events = skew_join(valid_events, hot_actors, "actor_id", "left_semi")
    regular_events = skew_join(valid_events, hot_actors, "actor_id", "left_anti")
    hot_sessionized = with_session_start(hot_events, "actor_id", "created_at", max_gap)
    regular_sessionized = sessionize_spans(
        regular_events, "actor_id", "created_at", "created_at", max_gap
    )
    return _aggregate_sessions(hot_sessionized, F.count_distinct).unionByName(
        _aggregate_sessions(regular_sessionized, _count_distinct_small_groups)
    )


def _aggregate_sessions(
    events: DataFrame, count_distinct: Callable[[str], Column]
) -> DataFrame:
    return events.groupBy("actor_id", "session_start").agg(
        F.max("created_at").alias("session_end"),
        count_distinct("id").alias("n_events"),
        count_distinct("repo_id").alias("n_repos"),
    )


def _count_distinct_small_groups(column: str) -> Column:
    """Count distinct values in small groups, avoiding `count_distinct`'s per-column row expansion."""
    return size(collect_set(column)).cast("long")
