"""Daily volumes by event type, including metrics derived from event payloads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    sort_array,
    transform,
    weekday,
    when,
)

from devpulse.functions import payloads
from devpulse.functions.columns import all_not_null, evaluate_once
from devpulse.operators.calendars import build_calendar, fill_missing_days_by_key
from devpulse.operators.events import filter_by_event_types, filter_by_date_range
from devpulse.operators.medians import array_median
from devpulse.sources.schemas import CREATE_EVENT, PUSH_EVENT

REF_TYPES = ("repository", "branch", "tag")


def count_creates_by_ref_type(events: DataFrame) -> DataFrame:
    """Count daily create events by ref type: `repository`, `branch`, `tag` or `unknown`."""
    creates = filter_by_event_types(events, CREATE_EVENT).filter(
        all_not_null("id", "created_at")
    )
    ref_type = when(col("given").isin(*REF_TYPES), col("given")).otherwise("unknown")
    return (
        creates.withColumn("given", evaluate_once(payloads.ref_type("payload")))
        .groupBy(col("event_date").alias("report_date"), ref_type.alias("ref_type"))
        .agg(
            count_distinct("id").alias("n_events"),
            count_distinct("repo_id").alias("n_repos"),
            count_distinct("actor_id").alias("n_actors"),
        )
    )


def count_pushes_and_commits(events: DataFrame) -> DataFrame:
    """Count daily pushes, pushed commits and commits seen for the first time in their repository."""
    pushes = filter_by_event_types(events, PUSH_EVENT).filter(
        all_not_null("id", "created_at", "repo_id")
    )
    pushes = pushes.withColumnRenamed("event_date", "report_date")
    push_counts = pushes.groupBy("report_date").agg(
        count_distinct("id").alias("n_pushes"),
        count_distinct("repo_id").alias("n_repos"),
    )
    # The collect_set is bounded: each commit has at most one entry per calendar day.
    commit_counts = (
        pushes.withColumn("sha", explode(payloads.commit_shas("payload")))
        .groupBy("repo_id", "sha")
        .agg(collect_set("report_date").alias("days"))
        .select(posexplode(sort_array("days")).alias("position", "report_date"))
        .groupBy("report_date")
        .agg(
            count("*").alias("n_commits"),
            count_if(col("position") == 0).alias("new_commits"),
        )
    )
    return push_counts.join(commit_counts, "report_date", "left").fillna(0)


def detect_volume_anomalies(
    events: DataFrame,
    start_date: date,
    end_date: date,
    lookback_weeks: int = 8,
    tolerance: float = 5,
) -> DataFrame:
    """Flag anomalous daily row counts per event type against the same weekday in previous weeks.

    A day is `high` or `low` if it deviates from the historical median by more than `tolerance` times
    the median absolute deviation (MAD), using a minimum MAD of one row. The first `lookback_weeks`
    weeks only provide history and are excluded from the output.
    """
    valid_events = filter_by_date_range(events, start_date, end_date).filter(
        all_not_null("type")
    )
    counts = valid_events.groupBy("type", col("event_date").alias("report_date")).agg(
        count("*").alias("n_rows")
    )
    daily_counts = fill_missing_days_by_key(
        counts,
        "type",
        build_calendar(events.sparkSession, start_date, end_date, "report_date"),
    )
    weekday_window = Window.partitionBy("type", weekday("report_date")).orderBy(
        "report_date"
    )
    abs_deviations = transform("history", lambda n: F.abs(n - col("baseline")))
    deviation = col("n_rows") - col("baseline")
    threshold = tolerance * greatest("spread", lit(1))
    status = (
        when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn(
            "history",
            array_agg("n_rows").over(weekday_window.rowsBetween(-lookback_weeks, -1)),
        )
        .filter(col("report_date") >= start_date + timedelta(weeks=lookback_weeks))
        .withColumn("baseline", array_median(col("history")))
        .withColumn("spread", array_median(abs_deviations))
        .withColumn("verdict", status)
        .drop("history")
    )
