"""Uniqueness testing, diagnostics and deduplication for event ids. Nulls are never duplicates."""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    get,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    when,
)

from devpulse.errors import NotUniqueError
from devpulse.functions.columns import all_not_null
from devpulse.operators.joins import skew_join
from devpulse.operators.ranking import min_row_per_key
from devpulse.sources.schemas import FLAT_EVENT_COLUMNS
from devpulse.sources.workspace import MaterializedResult

# Columns that distinguish versions of an event, in order of precedence for deduplication.
VERSION_COLUMNS = tuple(name for name in FLAT_EVENT_COLUMNS if name != "id")

# Prefix for surrogate ids, randomized to prevent accidental or forged collisions with event ids.
_REJECTED_PLACEHOLDER = f"rejected_{token_hex(8)}"


def find_duplicate_values(df: DataFrame, column: str = "id") -> DataFrame:
    """Return the non-null values that occur more than once, with their count in `n_records`."""
    counts = (
        df.filter(all_not_null(column))
        .groupBy(column)
        .agg(count("*").alias("n_records"))
    )
    return counts.filter(col("n_records") > 1)


class UniquenessTest:
    """Tests event ids for uniqueness and stores the result."""

    def __init__(self, events: DataFrame) -> None:
        self._events = events
        self._repeated = MaterializedResult(find_duplicate_values(events))

    def __str__(self) -> str:
        return "ids are unique" if self.passed else f"{self._repeated.count} ids repeat"

    @property
    def passed(self) -> bool:
        """Whether all non-null ids are unique."""
        return not self._repeated.count

    def require_pass(self) -> None:
        """Raise `NotUniqueError` if the test failed."""
        if not self.passed:
            raise NotUniqueError(f"{self}, such as {self._repeated.rows.first().id!r}")

    def violations(self) -> DataFrame:
        """Count rows, loads and versions per duplicate id. One version indicates a plain reload."""
        duplicates = skew_join(self._events, self._repeated.rows, "id")
        return duplicates.groupBy("id", "n_records").agg(
            count_distinct("loaded_at").alias("n_loads"),
            count_distinct(struct(*VERSION_COLUMNS)).alias("n_versions"),
        )


def deduplicate_by_id(
    events: DataFrame,
    order_by: Sequence[str] = VERSION_COLUMNS,
    is_valid: Column | None = None,
) -> DataFrame:
    """Keep the first row by `order_by` for each non-null id, regardless of input order.

    If `is_valid` is given, only rows that satisfy it are deduplicated. Invalid and null-id rows are
    kept and flagged in a `rejected` column, so one pass can feed a table and its quarantine. They
    are keyed by position, so a retried task must receive its rows in the same order, as it does
    when reading files.
    """
    if is_valid is None:
        return min_row_per_key(events.filter(all_not_null("id")), ["id"], order_by)
    # Give each rejected row a unique surrogate id. A second key would widen every sorted row.
    key = col("id")
    surrogate_id = concat_ws(
        ":", lit(_REJECTED_PLACEHOLDER), monotonically_increasing_id(), key
    )
    keyed = events.withColumn(
        "id", when(all_not_null(key) & is_valid, key).otherwise(surrogate_id)
    )
    is_rejected = key.startswith(_REJECTED_PLACEHOLDER)
    original_id = get(split(key, ":", 3), 2)
    return min_row_per_key(keyed, ["id"], order_by).withColumns(
        {"id": when(is_rejected, original_id).otherwise(key), "rejected": is_rejected}
    )


def resolve_known_duplicates(events: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate like `deduplicate_by_id`, given a materialized table of every duplicate `id`.

    The events are scanned twice, but as long as Spark can broadcast that table, events with unique
    ids are neither sorted nor shuffled.
    """
    events_with_id = events.filter(all_not_null("id"))
    duplicate_ids = duplicates.select("id")
    unique_events = skew_join(events_with_id, duplicate_ids, "id", "left_anti")
    deduplicated = deduplicate_by_id(
        skew_join(events_with_id, duplicate_ids, "id", "left_semi")
    )
    return unique_events.unionByName(deduplicated).select(events.columns)
