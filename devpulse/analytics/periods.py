"""Compare activity before and after a split date. The split date belongs to the "after" period."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    weekday,
    when,
)

from devpulse.functions.columns import all_not_null, zero_if_null
from devpulse.functions.dates import HOURS_PER_DAY, utc_hour
from devpulse.operators.bots import filter_human_events, with_actor_kind
from devpulse.operators.events import filter_by_date_range

# Twelve whole weeks per period, so both periods have the same weekday distribution.
PERIOD_DAYS = 84

_METRICS = ("active_repos_number", "create_events_number")


def build_period_conditions(date_col: str, split_date: date) -> dict[str, Column]:
    """Return the filter condition for each period, keyed by period name."""
    return {"before": col(date_col) < split_date, "after": col(date_col) >= split_date}


def filter_around_split(events: DataFrame, split_date: date, days: int) -> DataFrame:
    """Filter events to `days` days on each side of the split date and add an `is_after` flag."""
    filtered = filter_by_date_range(
        events, split_date - timedelta(days=days), split_date + timedelta(days=days - 1)
    )
    return filtered.withColumn("is_after", col("event_date") >= split_date)


def compare_daily_activity(activity_fact: DataFrame, split_date: date) -> DataFrame:
    """Compare each metric's daily mean between periods: difference, ratio and Welch's t-statistic."""

    def compare_metric(metric: str) -> Column:
        before, after = (
            when(cond, col(metric))
            for cond in build_period_conditions("report_date", split_date).values()
        )
        difference = avg(after) - avg(before)
        diff_variance = sum(
            try_divide(var_samp(sample), count(sample)) for sample in (before, after)
        )
        return struct(
            lit(metric).alias("metric"),
            count(before).alias("days_before"),
            count(after).alias("days_after"),
            avg(before).alias("mean_before"),
            avg(after).alias("mean_after"),
            difference.alias("difference"),
            try_divide(avg(after), avg(before)).alias("ratio"),
            try_divide(difference, sqrt(diff_variance)).alias("t_value"),
        )

    comparisons = activity_fact.agg(
        array(*map(compare_metric, _METRICS)).alias("metrics")
    )
    return comparisons.select(inline("metrics"))


def rank_languages(
    language_fact: DataFrame, activity_fact: DataFrame, split_date: date
) -> DataFrame:
    """Rank languages by their gain in mean daily active repositories.

    Means cover all days in the activity fact, so days with no row for a language count as 0.
    """
    periods = build_period_conditions("report_date", split_date)
    day_counts = struct(*(count_if(cond).alias(name) for name, cond in periods.items()))
    n_repos = col("active_repos_number")
    totals = (
        language_fact.filter(all_not_null("report_date"))
        .groupBy("language_name")
        .agg(
            *(
                zero_if_null(F.sum(when(cond, n_repos))).alias(name)
                for name, cond in periods.items()
            )
        )
        .withColumn("days", activity_fact.agg(day_counts).scalar())
        .filter((col("days.before") > 0) & (col("days.after") > 0))
    )
    mean_before, mean_after = (col(name) / col(f"days.{name}") for name in periods)
    # Cross-multiply in integers so equal gains tie exactly. The window has only one row per language.
    scaled_gain = col("after") * col("days.before") - col("before") * col("days.after")
    return totals.select(
        "language_name",
        mean_before.alias("mean_before"),
        mean_after.alias("mean_after"),
        (mean_after - mean_before).alias("difference"),
        try_divide(mean_after, mean_before).alias("ratio"),
        F.row_number()
        .over(Window.orderBy(scaled_gain.desc(), "language_name"))
        .alias("change_rank"),
    )


def compare_hour_of_week_shares(events: DataFrame, split_date: date) -> DataFrame:
    """Compare the share of human events in each of the week's 168 UTC hours between periods."""
    periods = build_period_conditions("event_date", split_date)
    hour_of_week = (
        weekday("event_date") * HOURS_PER_DAY + utc_hour("created_at")
    ).alias("cell")
    hourly_counts = (
        filter_human_events(events)
        .filter(all_not_null("id", "created_at"))
        .select(hour_of_week, periods["after"].alias("is_after"), "id")
        .distinct()
        .groupBy("cell")
        .agg(
            count_if(~col("is_after")).alias("before"),
            count_if("is_after").alias("after"),
        )
    )
    hour_spine = events.sparkSession.range(7 * HOURS_PER_DAY).toDF("cell")
    global_window = Window.partitionBy()
    shares = {
        name: try_divide(zero_if_null(name), F.sum(name).over(global_window))
        for name in periods
    }
    return hour_spine.join(hourly_counts, "cell", "left").select(
        (floor(col("cell") / HOURS_PER_DAY) + 1).cast("int").alias("weekday"),
        (col("cell") % HOURS_PER_DAY).cast("int").alias("hour_of_day"),
        *(zero_if_null(name).alias(f"events_{name}") for name in periods),
        *(share.alias(f"share_{name}") for name, share in shares.items()),
        try_divide(shares["after"], shares["before"]).alias("lift"),
    )


def compare_by_segment(
    events: DataFrame, split_date: date, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compare event and repository counts between periods by actor kind, ownership and event type."""
    segment_cols = ["actor_kind", "ownership", "type"]
    by_period = (
        filter_around_split(with_actor_kind(events), split_date, days)
        .filter(all_not_null("id", "type"))
        .withColumn(
            "ownership", when(all_not_null("org_id"), "org").otherwise("personal")
        )
        .groupBy(*segment_cols, "is_after")
        .agg(
            count_distinct("id").alias("events"),
            count_distinct("repo_id").alias("repos"),
        )
    )
    pivoted = by_period.groupBy(segment_cols).agg(
        *_pivot_by_period("events"), *_pivot_by_period("repos")
    )
    return pivoted.withColumn("ratio", try_divide("events_after", "events_before"))


def compare_by_actor(
    events: DataFrame, split_date: date, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compare each actor's active days and longest streak between periods, and label the trend."""
    period_events = filter_around_split(events, split_date, days).filter(
        all_not_null("actor_id")
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("actor_id").orderBy("event_date")
    )
    by_period = (
        period_events.select("actor_id", "is_after", "event_date")
        .distinct()
        .withColumn("streak_id", date_sub("event_date", row_number))
        .groupBy("actor_id", "is_after", "streak_id")
        .count()
        .groupBy("actor_id", "is_after")
        .agg(
            F.sum("count").cast("int").alias("days"),
            F.max("count").cast("int").alias("streak"),
        )
    )
    days_before = col("days_before")
    days_after = col("days_after")
    trend = (
        when(days_before == 0, "started")
        .when(days_after == 0, "stopped")
        .when(days_after > days_before, "more")
        .when(days_after < days_before, "less")
        .otherwise("same")
    )
    pivoted = by_period.groupBy("actor_id").agg(
        *_pivot_by_period("days"), *_pivot_by_period("streak")
    )
    return pivoted.withColumn("trend", trend)


def _pivot_by_period(measure: str) -> list[Column]:
    """Return aggregate expressions that pivot `measure` into one column per period."""
    return [
        zero_if_null(F.max(when(col("is_after") == is_after, col(measure)))).alias(
            f"{measure}_{name}"
        )
        for name, is_after in (("before", False), ("after", True))
    ]
