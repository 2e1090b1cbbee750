"""Compaction of the small files that frequent appends create in a partitioned table."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from devpulse.sources.tables import FILE_SLOT, Table
from devpulse.sources.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024


def get_partition_file_stats(table: Table) -> DataFrame:
    """Return `n_files` and `n_bytes` per partition from a file listing, without opening files."""
    files_by_partition = table.files().groupBy(*table.partition_by)
    return files_by_partition.agg(
        count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partitions in place if they have more files than their size requires.

    Returns the number of partitions compacted. An interrupted run is completed by the next
    compaction or the next load into the table, without losing or duplicating rows.
    """
    table.finish_rewrite()
    target_file_count = greatest(ceil(col("n_bytes") / target_file_bytes), lit(1))
    file_stats = get_partition_file_stats(table).withColumn(
        "wanted_files", target_file_count
    )
    # Materialize, or Spark would estimate the listing at the table's size and use a shuffle join.
    fragmented = materialize(file_stats.filter(col("n_files") > col("wanted_files")))
    partitions = [
        tuple(row) for row in fragmented.select(*table.partition_by).collect()
    ]
    if not partitions:
        return 0

    # Hashing the row's position spreads even identical rows evenly and is stable across retries.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    df = table.read(partitions).withColumn("place", position_hash)
    slotted = _join_partition_stats(table, df, fragmented).select(
        *table.schema.names, pmod("place", "wanted_files").alias(FILE_SLOT)
    )
    table.rewrite_partitions(slotted, partitions)
    return len(partitions)


def compact_and_report(source: Table) -> DataFrame:
    """Compact a table of nested events and report row, id, repo and file counts per partition."""

    def get_file_counts(count_col: str) -> DataFrame:
        return get_partition_file_stats(source).select(
            *source.partition_by, col("n_files").alias(count_col)
        )

    files_before = materialize(get_file_counts("files_before"))
    compact(source)
    partitions = source.read().groupBy(*source.partition_by)
    row_stats = partitions.agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        count_distinct("repo.id").alias("n_repos"),
    )
    return _join_partition_stats(
        source,
        _join_partition_stats(source, row_stats, files_before),
        get_file_counts("files_after"),
    )


def _join_partition_stats(table: Table, df: DataFrame, stats: DataFrame) -> DataFrame:
    """Join partition stats to each row, using null-safe equality to match the null partition."""
    key_aliases = {name: f"facts_{name}" for name in table.partition_by}
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items())
    )
    return df.join(stats.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )
