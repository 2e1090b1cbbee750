"""Upsert events into the flat event table by id, without a table format that supports MERGE."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, struct, when

from devpulse.operators.events import collect_distinct_days
from devpulse.operators.joins import filter_by_batch_keys
from devpulse.operators.uniqueness import deduplicate_by_id
from devpulse.sources.tables import Table
from devpulse.sources.workspace import MaterializedResult, materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def upsert_events(table: Table, events_df: DataFrame) -> DataFrame:
    """Upsert events by id, matching existing rows across all date partitions.

    Only partitions with added, removed or updated rows are rewritten. Returns the changed rows,
    with an `outcome` column indicating whether each was inserted or updated.
    """
    table.finish_rewrite()
    columns = table.schema.names
    batch = MaterializedResult(deduplicate_by_id(events_df.select(columns)))
    existing_df = filter_by_batch_keys(table.read(), batch.rows, "id").select(
        "id", struct(*columns).alias("old")
    )
    is_new = col("old").isNull()
    changes_df = materialize(
        batch.rows.join(existing_df, "id", "left")
        .filter(~col("old").eqNullSafe(struct(*columns)))
        .select(
            *columns,
            when(is_new, INSERTED).otherwise(UPDATED).alias("outcome"),
            when(is_new, col("event_date"))
            .otherwise(col("old.event_date"))
            .alias("old_day"),
        )
    )
    batch.discard()

    affected_days_df = changes_df.select(
        explode(array("event_date", "old_day")).alias("day")
    )
    partitions = [(day,) for day in collect_distinct_days(affected_days_df, "day")]
    if partitions:
        unchanged_df = table.read(partitions).join(changes_df, "id", "left_anti")
        table.rewrite_partitions(
            unchanged_df.unionByName(changes_df.select(columns)), partitions
        )
    return changes_df.drop("old_day")
