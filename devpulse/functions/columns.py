"""Column predicates and helpers shared across transformations."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike `dropna`, this pushes down to the Parquet scan."""
    return reduce(and_, (as_column(column).isNotNull() for column in columns))


def zero_if_null(column: ColumnOrName) -> Column:
    """Replace null with 0, e.g. for a count from an outer join or an empty sum."""
    return coalesce(column, lit(0))


def latest_value(value: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Aggregate to the latest non-null value, breaking ties by the smallest value."""
    sort_key = struct(
        (-unix_micros(timestamp)).alias("age"), as_column(value).alias("value")
    )
    return F.min(when(all_not_null(value, timestamp), sort_key))["value"]


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter that references it, which can
    repeat work such as JSON parsing. A generator acts as an optimisation barrier.
    """
    return explode(array(expression))
