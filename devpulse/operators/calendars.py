"""Date spines and gap filling, so that days without activity count as 0."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
)

from devpulse.functions.columns import all_not_null
from devpulse.functions.dates import explode_date_range


def build_calendar(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from `start_date` to `end_date`, inclusive, in `date_col`."""
    return spark.range(1, numPartitions=1).select(
        explode_date_range(start_date, end_date).alias(date_col)
    )


def fill_missing_days(
    counts: DataFrame, date_col: str, step_days: int = 1
) -> DataFrame:
    """Zero-fill missing days between the earliest and latest dates. Reads `counts` twice."""
    epoch_days = sequence(
        unix_date(F.min(date_col)), unix_date(F.max(date_col)), lit(step_days)
    )
    calendar = counts.agg(epoch_days.alias("days")).select(
        explode("days").alias(date_col)
    )
    return (
        calendar.withColumn(date_col, date_from_unix_date(date_col))
        .join(counts, date_col, "left")
        .fillna(0)
    )


def fill_missing_days_by_key(
    counts: DataFrame, key: str, calendar: DataFrame
) -> DataFrame:
    """Return one row per key and `calendar` date, zero-filling gaps and dropping other dates.

    `calendar` must have one column. The date range bounds the size of the array exploded for each
    key. Reads `counts` twice.
    """
    (date_col,) = calendar.columns
    all_days = (
        calendar.filter(all_not_null(date_col)).agg(collect_set(date_col)).scalar()
    )
    grid = (
        counts.select(key)
        .distinct()
        .withColumn(date_col, all_days)
        .withColumn(date_col, explode(date_col))
    )
    return grid.join(counts, [key, date_col], "left").fillna(0)
