"""Repository analytics: creation, name history, branch lifetimes and activity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from devpulse.functions import payloads
from devpulse.functions.columns import all_not_null, evaluate_once, zero_if_null
from devpulse.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_month,
)
from devpulse.operators.calendars import fill_missing_days
from devpulse.operators.events import filter_by_event_types, get_repo_creation_times
from devpulse.operators.joins import skew_join
from devpulse.operators.medians import median_seconds
from devpulse.operators.sequences import build_value_history
from devpulse.sources.schemas import CREATE_EVENT, DELETE_EVENT, PUSH_EVENT
from devpulse.sources.workspace import materialize


def build_name_history(events: DataFrame) -> DataFrame:
    """Build each repository's name history (SCD Type 2). Reusing a name starts a new version."""
    valid_events = events.filter(all_not_null("repo_id", "repo_name", "created_at"))
    return build_value_history(valid_events, "repo_id", "created_at", "repo_name")


def compute_branch_lifetimes(events: DataFrame) -> DataFrame:
    """Return one row per branch lifetime, from creation to the next deletion, if any.

    Consecutive create events for a branch belong to the same lifetime. Timestamps are encoded as
    half-microsecond ticks, with deletions on odd ticks, so that a deletion sorts after a creation
    with the same timestamp.
    """
    is_deletion = col("type") == DELETE_EVENT
    ticks = 2 * unix_micros("created_at") + is_deletion.cast("int")
    branch_events = (
        filter_by_event_types(events, CREATE_EVENT, DELETE_EVENT)
        .filter(all_not_null("created_at", "repo_id"))
        .withColumn("branch", evaluate_once(payloads.branch_name("payload")))
        .filter(all_not_null("branch"))
        .select(
            struct("repo_id", "branch").alias("key"),
            timestamp_micros(ticks).alias("at"),
            is_deletion.alias("deleted"),
        )
    )
    start_micros, end_micros = (
        shiftright(unix_micros(column), 1) for column in ("valid_from", "valid_to")
    )
    history = build_value_history(materialize(branch_events), "key", "at", "deleted")
    return history.filter(~col("deleted")).select(
        "key.*",
        shiftright(col("version") + 1, 1).alias("life_no"),
        timestamp_micros(start_micros).alias("born_at"),
        timestamp_micros(end_micros).alias("deleted_at"),
        ((end_micros - start_micros) / MICROS_PER_SECOND).alias("lifetime_seconds"),
    )


def count_rolling_active_repos(
    events: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return exact daily counts of active repositories over trailing windows, sized in days.

    Each repository is counted once, under its most recent active day, which stays valid until the
    next one. This only requires a small aggregate of counts by active day and validity span.
    """
    max_window_days = max(window_sizes)
    active_days = (
        events.filter(all_not_null("created_at", "repo_id"))
        .select("repo_id", "event_date")
        .distinct()
    )
    next_active_day = lead("event_date").over(
        Window.partitionBy("repo_id").orderBy("event_date")
    )
    span_days = least(datediff(next_active_day, "event_date"), lit(max_window_days))
    spans = materialize(
        active_days.withColumn("days", span_days).groupBy("event_date", "days").count()
    )

    def count_repos_in_window(days: int) -> Column:
        return zero_if_null(F.sum(when(col("age") < days, col("count")))).alias(
            f"repos_{days}d"
        )

    counts = (
        spans.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("event_date", "age").alias("report_date"))
        .agg(*map(count_repos_in_window, window_sizes))
        .filter(col("report_date") <= spans.agg(F.max("event_date")).scalar())
    )
    stickiness = try_divide(f"repos_{min(window_sizes)}d", f"repos_{max_window_days}d")
    return fill_missing_days(counts, "report_date").withColumn("stickiness", stickiness)


def compute_time_to_first_push(events: DataFrame) -> DataFrame:
    """Compute first-push metrics for each monthly cohort of new repositories.

    Reports how many received a push, how many did so within a day, and the median time to it.
    """
    creation_times = materialize(get_repo_creation_times(events))
    pushes = filter_by_event_types(events, PUSH_EVENT).select("repo_id", "created_at")
    cohort_month = utc_month("born_at").alias("month_start")
    first_push_delays = materialize(
        skew_join(pushes, creation_times, "repo_id")
        .filter(col("created_at") >= col("born_at"))
        .groupBy("repo_id", cohort_month)
        .agg(F.min(micros_between("born_at", "created_at")).alias("wait"))
    )
    pushed_repo_counts = first_push_delays.groupBy("month_start").agg(
        count("*").alias("pushed_repos"),
        count_if(col("wait") <= SECONDS_PER_DAY * MICROS_PER_SECOND).alias(
            "pushed_in_day"
        ),
    )
    return (
        creation_times.groupBy(cohort_month)
        .agg(count("*").alias("new_repos"))
        .join(pushed_repo_counts, "month_start", "left")
        .fillna(0)
        .join(
            median_seconds(first_push_delays, "month_start", "wait"),
            "month_start",
            "left",
        )
        .withColumnRenamed("median_seconds", "median_wait_seconds")
    )
