"""Exact distinct event counts across a fan-out join.

Counting distinct ids after the language join would shuffle every event once per language. Almost
every id has identical values in all its rows, so it belongs to one group and can be pre-aggregated
before the join. Only the few ids with conflicting rows need to be joined individually.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from devpulse.sources.workspace import materialize


def preaggregate_events(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into partial counts for `count_distinct_events`.

    Every combination of the non-id columns is kept. Each row has either a null `id` and the number
    of ids found only in that combination (`n_settled`), or one conflicting `id` and a count of 0.
    A row must not appear more than once in any group of the final aggregation.
    """
    value_cols = [name for name in events.columns if name != "id"]
    values = struct(*value_cols)
    bounds_by_id = events.groupBy("id").agg(
        F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    is_consistent = col("id").isNotNull() & (col("least") == col("greatest"))
    counts = materialize(
        bounds_by_id.select("least.*", is_consistent.alias("is_settled"), "id")
        .withColumn("id", when(~col("is_settled"), col("id")))
        .groupBy(*value_cols, "is_settled", "id")
        .agg(count("*").alias("n_settled"))
    )
    # Materialize these ids separately so Spark sees their small size and avoids reshuffling events.
    conflicting_ids = materialize(
        counts.filter(~col("is_settled")).select(col("id").alias("open_id"))
    )
    conflicting_events = events.join(
        conflicting_ids, col("id").eqNullSafe(col("open_id")), "left_semi"
    )
    distinct_conflicts = materialize(conflicting_events.distinct()).withColumn(
        "n_settled", lit(0)
    )
    return (
        counts.filter("is_settled").drop("is_settled").unionByName(distinct_conflicts)
    )


def count_distinct_events() -> Column:
    """Return an aggregate expression counting distinct non-null ids in pre-aggregated events."""
    return F.sum("n_settled") + count_distinct("id")
