"""Exact medians for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    get,
    lit,
    shiftright,
    sort_array,
)

from devpulse.functions.columns import all_not_null
from devpulse.functions.dates import MICROS_PER_SECOND
from devpulse.operators.joins import skew_join


def exact_median(df: DataFrame, key: str, value_col: str, bin_width: int) -> DataFrame:
    """Compute an integer column's `median` per key, averaging the middle two for even counts.

    Spark's built-in exact median collects a whole group in one task. This uses a histogram to find
    the one or two bins containing the median and sorts only their distinct values. Both steps stay
    small if `bin_width` is about the square root of the value range. Reads `df` twice.
    """
    binned = df.filter(all_not_null(value_col)).select(
        key,
        value_col,
        call_function("div", col(value_col), lit(bin_width)).alias("bin"),
    )
    histogram = binned.groupBy(key, "bin").count()
    middle_bins = (
        histogram.withColumn("total", F.sum("count").over(Window.partitionBy(key)))
        .withColumn("below", _count_before([key], "bin"))
        .filter(_contains_median())
        .drop("count")
    )
    middle_values = (
        skew_join(binned, middle_bins, [key, "bin"])
        .groupBy(key, "bin", "total", "below", value_col)
        .count()
        .withColumn("below", col("below") + _count_before([key, "bin"], value_col))
        .filter(_contains_median())
    )
    return middle_values.groupBy(key).agg(avg(value_col).alias("median"))


def median_seconds(df: DataFrame, key: str, micros_col: str) -> DataFrame:
    """Compute the exact `median_seconds` per key from microsecond durations up to years long."""
    medians = exact_median(df, key, micros_col, bin_width=10 * MICROS_PER_SECOND)
    return medians.select(
        key, (col("median") / MICROS_PER_SECOND).alias("median_seconds")
    )


def array_median(values: Column) -> Column:
    """Return the median of a small array."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def _count_before(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("count")


def _contains_median() -> Column:
    """Return whether at most half of all values lie below this entry and at most half above it."""
    count_below = col("below")
    total = col("total")
    return (2 * count_below <= total) & (2 * (count_below + col("count")) >= total)
