"""Exact distinct counts for months, quarters and years in a single large shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    expr,
    grouping,
    inline,
    lit,
    make_date,
    struct,
    when,
    year,
)

from devpulse.functions.columns import all_not_null, zero_if_null
from devpulse.operators.languages import inner_join_languages
from devpulse.operators.tallies import preaggregate_events

# Period length in months for each grain.
_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}


def rollup_activity(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Count active repositories, active actors and events per period, by language and in total.

    Total rows have a null language. Distinct counts are not additive across months, so each
    repository, actor and event id with conflicting rows gets a yearly bitmask of the months in which
    it occurs. Counting by bitmask produces a small table from which every grain is derived.
    """
    valid_events = events.filter(all_not_null("created_at")).select(
        "id",
        year("event_date").alias("year"),
        expr("shiftleft(1, month(event_date) - 1)").alias("months"),
        "repo_id",
        "actor_id",
        "repo_name",
    )
    preaggregated = preaggregate_events(valid_events)
    with_totals = inner_join_languages(preaggregated, languages).unionByName(
        preaggregated, allowMissingColumns=True
    )
    measures = {
        "active_repos": "repo_id",
        "active_actors": "actor_id",
        "n_events": "id",
    }
    dimensions = ["year", "language_name"]
    # An extra grouping set by month sums the pre-aggregated counts of non-conflicting event ids.
    grouping_keys = [*measures.values(), "month"]
    non_conflicting_count = when(grouping("month") == 0, F.sum("n_settled")).alias(
        "n_settled"
    )
    counts = {name: F.count(column) for name, column in measures.items()}
    counts["n_events"] += zero_if_null(F.sum("n_settled"))
    bitmask_counts = (
        with_totals.withColumn("month", col("months"))
        .groupingSets(
            [[*dimensions, key] for key in grouping_keys], *dimensions, *grouping_keys
        )
        .agg(bit_or("months").alias("months"), non_conflicting_count)
        .groupBy(*dimensions, "months")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    period_start = make_date("year", "first_month", lit(1)).alias("period_start")
    return (
        bitmask_counts.select("*", _explode_year_periods())
        .filter(col("months").bitwiseAND(col("period_months")) != 0)
        .groupBy("grain", period_start, "language_name")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _explode_year_periods() -> Column:
    periods = (
        struct(
            lit(grain).alias("grain"),
            lit(month_offset + 1).alias("first_month"),
            lit(((1 << n_months) - 1) << month_offset).alias("period_months"),
        )
        for grain, n_months in _MONTHS_PER_GRAIN.items()
        for month_offset in range(0, 12, n_months)
    )
    return inline(array(*periods))
