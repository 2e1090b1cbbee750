"""Approximate aggregations using mergeable sketches, so the counting step shuffles only sketches.

Distinct counts use theta sketches. They are exact for small sets, support intersection, and depend
only on the set of values, so duplicates and row order do not affect the estimates.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)
from pyspark.sql.types import BinaryType

from devpulse.analytics.periods import build_period_conditions
from devpulse.functions.columns import ColumnOrName, all_not_null
from devpulse.functions.dates import utc_month
from devpulse.operators.events import filter_by_event_types
from devpulse.operators.languages import inner_join_languages
from devpulse.operators.sequences import compute_time_gaps
from devpulse.sources.schemas import DAY, PUSH_EVENT, TEXT, build_schema
from devpulse.sources.tables import Table

# 2^13 hashes: at most 64 KB per sketch, with a standard error of 1.1%.
LOG_SKETCH_SIZE = 13


def estimate_daily_language_counts(
    events: DataFrame, languages: DataFrame
) -> DataFrame:
    """Estimate distinct active repositories and actors per day and language."""
    activity = events.filter(all_not_null("created_at")).select(
        _report_date(), "repo_name", "repo_id", "actor_id"
    )
    grouped = inner_join_languages(activity.distinct(), languages).groupBy(
        "report_date", "language_name"
    )
    return grouped.agg(
        theta_sketch_estimate(_theta_sketch("repo_id")).alias("active_repos"),
        theta_sketch_estimate(_theta_sketch("actor_id")).alias("active_actors"),
    )


def get_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table for `build_daily_repo_sketches`, partitioned by month for reasonable file sizes."""
    schema = build_schema(
        report_date=DAY, language_name=TEXT, repos=BinaryType(), month_start=DAY
    )
    description = "A sketch of the active repositories of each day and language."
    return Table(spark, path, schema, ("month_start",), description)


def build_daily_repo_sketches(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Build one theta sketch of active repositories per day and language."""
    activity = events.filter(all_not_null("created_at", "repo_id")).select(
        _report_date(), "repo_name", "repo_id"
    )
    grouped = inner_join_languages(activity.distinct(), languages).groupBy(
        "report_date", "language_name"
    )
    sketches = grouped.agg(_theta_sketch("repo_id").alias("repos"))
    return sketches.withColumn("month_start", trunc("report_date", "month"))


def estimate_repos_by_period(
    daily_sketches: DataFrame, grains: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Estimate active repositories per language at coarser time grains by merging daily sketches."""
    period_start = expr("trunc(report_date, grain)").alias("period_start")
    merged_sketch = theta_union_agg("repos", LOG_SKETCH_SIZE)
    return (
        daily_sketches.withColumn("grain", explode(lit(list(grains))))
        .groupBy("grain", period_start, "language_name")
        .agg(
            count("*").cast("int").alias("n_days"),
            theta_sketch_estimate(merged_sketch).alias("active_repos"),
        )
    )


def estimate_period_overlap(
    events: DataFrame, languages: DataFrame, split_date: date
) -> DataFrame:
    """Estimate distinct actors per language before the split date, after it, and in both periods."""
    periods = build_period_conditions("event_date", split_date)
    actor_cols = (
        when(cond, col("actor_id")).alias(name) for name, cond in periods.items()
    )
    activity = events.filter(all_not_null("created_at", "actor_id")).select(
        "repo_name", *actor_cols
    )
    sketches = (
        inner_join_languages(activity.distinct(), languages)
        .groupBy("language_name")
        .agg(*(_theta_sketch(name).alias(name) for name in periods))
    )
    n_before = theta_sketch_estimate("before")
    n_after = theta_sketch_estimate("after")
    n_overlap = theta_sketch_estimate(theta_intersection("before", "after"))
    return sketches.select(
        "language_name",
        n_before.alias("actors_before"),
        n_after.alias("actors_after"),
        least(n_overlap, n_before, n_after).alias("actors_both"),
    )


def estimate_push_gap_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate monthly quantiles of seconds between an actor's pushes, within 0.1% rank error."""
    pushes = filter_by_event_types(events, PUSH_EVENT).filter(
        all_not_null("actor_id", "created_at")
    )
    quantiles = percentile_approx(
        "gap_seconds", [p / 100 for p in percentiles], accuracy=1000
    )
    return (
        compute_time_gaps(pushes, "actor_id", "created_at")
        .groupBy(utc_month("created_at").alias("month_start"))
        .agg(count("*").alias("n_gaps"), quantiles.alias("quantiles"))
        .withColumns({f"p{p}": col("quantiles")[i] for i, p in enumerate(percentiles)})
        .drop("quantiles")
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find repositories and actors that account for at least `min_share` of a month's rows.

    Entities below half of `min_share` are never returned. A frequent-items sketch with c counters
    has an error of at most 3.5 / c of the row count. Here that is less than `min_share` / 8, so a
    threshold of 0.75 * `min_share` satisfies both guarantees.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"The share must be from 0.0001 to 1, got {min_share}")
    k = lit(math.ceil(2 / min_share))
    max_items_tracked = lit(math.ceil(30 / min_share))
    monthly_top_k = (
        events.filter(all_not_null("created_at"))
        .groupBy(trunc("event_date", "month").alias("month_start"))
        .agg(
            count("*").alias("month_rows"),
            call_function("approx_top_k", col("repo_id"), k, max_items_tracked).alias(
                "repo"
            ),
            call_function("approx_top_k", col("actor_id"), k, max_items_tracked).alias(
                "actor"
            ),
        )
    )
    unpivoted = monthly_top_k.unpivot(
        ["month_start", "month_rows"], ["repo", "actor"], "entity_kind", "top"
    )
    entities = unpivoted.select(
        "month_start",
        "entity_kind",
        inline("top").alias("entity_id", "est_rows"),
        "month_rows",
    )
    is_heavy_hitter = col("est_rows") >= 0.75 * min_share * col("month_rows")
    return entities.filter(all_not_null("entity_id") & is_heavy_hitter)


def _theta_sketch(column: ColumnOrName) -> Column:
    return theta_sketch_agg(column, LOG_SKETCH_SIZE)


def _report_date() -> Column:
    return col("event_date").alias("report_date")
