"""Joins that tolerate skewed keys.

None of them forces a broadcast: Spark broadcasts a side only after checking its size.
"""

from functools import reduce
from itertools import groupby, takewhile
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, length, lit, when, xxhash64

from devpulse.functions.columns import all_not_null

_LEADING_DIGITS, _MAX_RANGES = 4, 32


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark does not split a skewed join when an aggregation before or after it shares its
    partitioning. Adding one bit of the key's hash to the join keys leaves the result unchanged
    but gives the join its own partitioning.
    """
    keys = [on] if isinstance(on, str) else on
    left, right = (
        side.withColumn("key_bit", xxhash64(*keys) < 0) for side in (df, lookup)
    )
    if left.select(keys).dtypes != right.select(keys).dtypes:
        raise TypeError(
            f"The two sides must give {keys} the same types, to hash them alike"
        )
    return left.join(right, [*keys, "key_bit"], how).drop("key_bit")


def shuffle_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run `skew_join` as a sort-merge join, for jobs with many joins whose inputs all grow.

    Spark limits each broadcast by its compressed size, but not their total. An iterative job would
    otherwise collect its entire state in one process several times per iteration.
    """
    return skew_join(df, lookup.hint("merge"), on, how)


def filter_by_batch_keys(large: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Keep the rows of `large` whose key is in `batch`. Reads `batch` twice.

    Event ids increase over time, so a few range predicates around the batch's keys let the scan
    skip most historical data using file statistics. The remaining rows are not shuffled as long as
    the batch can be broadcast.
    """
    range_filters = (
        col(key).between(*bounds) for bounds in _compute_key_ranges(batch, key)
    )
    candidates = large.filter(reduce(or_, range_filters, lit(False)))
    return skew_join(candidates, batch.select(key), key, "left_semi")


def not_yet_in(batch: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """Return the rows of `batch` whose key is not in `large`. Batch keys must be unique."""
    return batch.join(
        filter_by_batch_keys(large.select(key), batch, key).distinct(), key, "left_anti"
    )


def _compute_key_ranges(batch: DataFrame, key: str) -> list[tuple[str, str]]:
    """Compute a few ranges covering the batch's string keys, one per key length and prefix.

    Ids of different lengths interleave in lexicographic order, and one late-arriving id must not
    widen a range to every id in between. Uses the longest prefix that stays within `_MAX_RANGES`.
    """
    key_length = length(key)
    prefix_lengths = explode(lit(list(range(-1, _LEADING_DIGITS + 1))))
    prefix = F.left(key, least(key_length - _LEADING_DIGITS, lit(_LEADING_DIGITS)))
    bounds = F.min("least").alias("least"), F.max("greatest").alias("greatest")
    ranges = (
        batch.filter(all_not_null(key))
        .groupBy(key_length.alias("size"), prefix.alias("head"))
        .agg(F.min(key).alias("least"), F.max(key).alias("greatest"))
        .withColumn("digits", prefix_lengths)
        .groupBy(
            "digits", when(col("digits") >= 0, col("size")), F.left("head", "digits")
        )
        .agg(*bounds)
        .orderBy("digits")
        .limit((_LEADING_DIGITS + 3) * _MAX_RANGES)
        .collect()
    )
    # Each level subdivides the previous one, starting from a single range.
    levels = (list(level) for _, level in groupby(ranges, lambda row: row.digits))
    *_, finest_level = [], *takewhile(lambda level: len(level) <= _MAX_RANGES, levels)
    return sorted((row.least, row.greatest) for row in finest_level)
