"""Skew-resistant selection of the top rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` and then the other columns, nulls last.

    Uses an aggregation, so each task shuffles one row per key however many duplicates it holds.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    sort_key = struct(
        *(
            field
            for name in sort_cols
            for field in (isnull(name).alias(f"no_{name}"), col(name))
        )
    )
    min_rows = df.groupBy(*keys).agg(F.min(sort_key).alias("least"))
    return min_rows.select(
        *(name if name in keys else f"least.{name}" for name in df.columns)
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so a large group is never shuffled
    in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
