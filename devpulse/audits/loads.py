"""Audits of the data loaded into the source table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnull,
    when,
)

from devpulse.functions.columns import all_not_null, zero_if_null
from devpulse.functions.dates import utc_day
from devpulse.functions.file_names import daily_file_name
from devpulse.functions.json_text import is_object
from devpulse.operators.joins import skew_join
from devpulse.sources.workspace import materialize

_NULL_CHECK_COLUMNS = ("id", "created_at", "type", "repo_id", "repo_name", "actor_id")


def compute_load_quality(events: DataFrame) -> DataFrame:
    """Count nulls, duplicate ids, malformed payloads and late rows per load date.

    Rows are usually loaded the day after the event, so any longer delay counts as late.
    """
    with_load_date = events.withColumn("load_date", utc_day("loaded_at"))
    delay_days = datediff("load_date", "event_date")
    metrics = with_load_date.groupBy("load_date").agg(
        count("*").alias("n_rows"),
        *(count_if(isnull(name)).alias(f"null_{name}") for name in _NULL_CHECK_COLUMNS),
        count(when(all_not_null("payload") & ~is_object("payload"), 1)).alias(
            "bad_payloads"
        ),
        count_if(delay_days > 1).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    # Count distinct ids separately to avoid shuffling all the partial aggregates with every id.
    id_counts = with_load_date.groupBy("load_date").agg(
        count_distinct("id").alias("n_ids")
    )
    return metrics.join(id_counts, "load_date").select(
        "load_date",
        "n_rows",
        *(f"null_{name}" for name in _NULL_CHECK_COLUMNS),
        (col("n_rows") - col("null_id") - col("n_ids")).alias("repeated_rows"),
        "bad_payloads",
        "late_rows",
        "max_delay_days",
    )


def summarize_daily_files(events: DataFrame) -> DataFrame:
    """Summarize the rows loaded from each daily file, by event date and type."""
    summary = events.groupBy("file_date", "event_date", "type").agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        *(
            count_distinct(f"{entity}_id").alias(f"n_{entity}s")
            for entity in ("repo", "org", "actor")
        ),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return summary.select(
        daily_file_name("file_date").alias("daily_file"), *summary.columns[1:]
    )


def recount_loaded_rows(backfill_results: DataFrame, source: DataFrame) -> DataFrame:
    """Return the backfill results with `rows_loaded` recomputed from the current source table."""
    with_counts = backfill_results.join(
        source.groupBy("file_date").count(), "file_date", "left"
    )
    return with_counts.withColumn("rows_loaded", zero_if_null("count")).drop("count")


def compute_completeness_by_delay(events: DataFrame) -> DataFrame:
    """Count events by days from event date to first load, with the cumulative share loaded.

    Use this to choose a streaming watermark delay or a build's lookback window. Events are keyed by
    id and event date. The unpartitioned window is safe because it has only one row per day of delay.
    """
    grouped_events = events.filter(all_not_null("id", "created_at")).groupBy(
        "id", "event_date"
    )
    delay_days = datediff(utc_day(F.min("loaded_at")), "event_date").alias("delay_days")
    delay_counts = (
        grouped_events.agg(delay_days)
        .groupBy("delay_days")
        .agg(count("*").alias("n_events"))
    )
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event_count = F.sum("n_events")
    return delay_counts.withColumn(
        "share_arrived",
        event_count.over(cumulative_window) / event_count.over(total_window),
    )


def compute_load_overlap(events: DataFrame) -> DataFrame:
    """Count each load's distinct ids and those not seen in any earlier load.

    A load is `fresh` if all its ids are new, `reload` if none are, and `overlap` otherwise.
    """
    valid_events = events.filter(all_not_null("id"))
    loads = valid_events.groupBy("loaded_at").agg(count_distinct("id").alias("n_ids"))
    first_loads = valid_events.groupBy("id").agg(F.min("loaded_at").alias("loaded_at"))
    new_id_count = zero_if_null("count")
    status = when(new_id_count == col("n_ids"), "fresh").when(
        new_id_count == 0, "reload"
    )
    return loads.join(
        first_loads.groupBy("loaded_at").count(), "loaded_at", "left"
    ).select(
        *loads.columns,
        new_id_count.alias("new_ids"),
        status.otherwise("overlap").alias("verdict"),
    )


def count_missed_late_rows(events: DataFrame) -> DataFrame:
    """Count the late rows per event date that an incremental run after every load would miss.

    A date is closed by the first load of any later date, and rows loaded after that cutoff are
    missed. Every load's high-water mark can therefore be derived from each date's first load, using
    only one row per date.
    """
    valid_events = events.filter(all_not_null("created_at"))
    daily_stats = materialize(
        valid_events.groupBy("event_date").agg(
            count("*").alias("total_rows"),
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
    )
    later_days_window = Window.orderBy(desc("event_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = daily_stats.withColumn(
        "closed_at", F.min("first_load").over(later_days_window)
    )
    affected_days = cutoffs.filter(col("last_load") > col("closed_at"))

    is_missed = col("loaded_at") > col("closed_at")
    missed_counts = (
        skew_join(valid_events, affected_days, "event_date")
        .groupBy("event_date", "total_rows", "id")
        .agg(
            count_if(is_missed).alias("missed_rows"), bool_and(is_missed).alias("lost")
        )
        .groupBy("event_date", "total_rows")
        .agg(
            F.sum("missed_rows").alias("missed_rows"),
            count_if(col("lost") & all_not_null("id")).alias("lost_ids"),
        )
    )
    return missed_counts.join(_compute_lag_at_last_load(daily_stats), "event_date")


def _compute_lag_at_last_load(daily_stats: DataFrame) -> DataFrame:
    """Compute each event date's lag in days behind the high-water mark at its last load.

    The high-water mark never decreases, so this is also the date's maximum lag.
    """
    load_times = daily_stats.unpivot(
        "event_date", ["first_load", "last_load"], "moment", "at"
    )
    is_first_load = col("moment") == "first_load"
    # On ties, sort last_load before first_load so that only earlier loads set the high-water mark.
    cumulative_window = Window.orderBy("at", is_first_load).rowsBetween(
        Window.unboundedPreceding, 0
    )
    high_water_mark = F.max(when(is_first_load, col("event_date"))).over(
        cumulative_window
    )
    with_lag = load_times.withColumn(
        "max_days_behind", datediff(high_water_mark, "event_date")
    )
    return with_lag.filter(~is_first_load).select("event_date", "max_days_behind")


def count_rows_by_layer(
    spark: SparkSession, source_table: str, database: str
) -> DataFrame:
    """Return daily row counts for a source table alongside the counts in the published models."""

    def aggregate_by_day(table: str, date_column: str, measure: Column) -> DataFrame:
        return (
            spark.table(table)
            .groupBy(col(date_column).alias("event_date"))
            .agg(measure)
        )

    row_count = count("*")
    repo_count = F.max("active_repos_number").alias("active_repos_number")
    layers = (
        aggregate_by_day(source_table, "event_date", row_count.alias("source_rows")),
        aggregate_by_day(
            f"{database}.events", "event_date", row_count.alias("model_rows")
        ),
        aggregate_by_day(f"{database}.daily_activity", "report_date", repo_count),
        aggregate_by_day(
            f"{database}.daily_language_activity",
            "report_date",
            row_count.alias("language_rows"),
        ),
    )
    return reduce(
        lambda acc, layer: acc.join(layer, "event_date", "left"), layers
    ).fillna(0)
