"""Load packs into the nested source table."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from devpulse.functions.file_names import pack_name
from devpulse.operators.lines import parse_and_validate_lines, require_valid_lazily
from devpulse.sources import storage
from devpulse.sources.packs import PackStore
from devpulse.sources.schemas import DAY, SOURCE_EVENT_SCHEMA, build_schema
from devpulse.sources.tables import Partition, Table, create_database

LOAD_MODES = ("replace", "append")


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. `mode` is `create` if the table did not already exist.

    `first_day` is the earliest event date with added or removed rows. Downstream models are stale
    from that date onward.
    """

    mode: str
    rows_loaded: int
    table_rows: int
    first_day: date | None = field(default=None, compare=False)


def get_source_table(spark: SparkSession, path: str) -> Table:
    """Return the nested source table.

    Hourly files can contain late-arriving events, so the table is partitioned by event date and
    then by file date. This allows one file date to be overwritten without affecting the others.
    """
    return Table(
        spark,
        path,
        build_schema(SOURCE_EVENT_SCHEMA, event_date=DAY, file_date=DAY),
        ("event_date", "file_date"),
        "Events as they were loaded from the archive, repeats included.",
    )


def load_events(
    events: DataFrame,
    days: Sequence[date],
    table: Table,
    mode: str = "replace",
    loaded_at: datetime | None = None,
    skip_shuffle_when: Column | None = None,
) -> LoadReport:
    """Load events for the given file dates into the source table, creating it if needed.

    `replace` overwrites existing rows for those file dates; `append` only adds rows. Rows are
    stamped with `loaded_at`, which defaults to the current time. `skip_shuffle_when` matches rows
    that need no shuffle; see `Table.replace_partitions`. Data from other file dates is neither
    listed nor read.
    """
    if mode not in LOAD_MODES:
        raise ValueError(
            f"Unknown load mode {mode!r}; choose from {', '.join(LOAD_MODES)}"
        )
    df = events.withColumn("loaded_at", lit(loaded_at or datetime.now(UTC)))
    table_existed, row_counts, file_days = (
        table.is_built(),
        get_partition_row_counts(table),
        set(days),
    )
    partitions_to_replace = (
        [partition for partition in row_counts if partition[1] in file_days]
        if mode == "replace"
        else None
    )
    storage.write_note(table.spark, _row_counts_path(table), {})
    rows_loaded, written_partitions = table.load(
        df, partitions_to_replace, skip_shuffle_when
    )
    updated_counts = dict.fromkeys(partitions_to_replace or [], 0) | _count_rows(
        table, written_partitions
    )
    row_counts |= updated_counts
    entries = [(*partition, count) for partition, count in row_counts.items()]
    storage.write_note(table.spark, _row_counts_path(table), {"rows": entries})
    first_day = min((day for day, _ in updated_counts if day), default=None)
    return LoadReport(
        mode if table_existed else "create",
        rows_loaded,
        sum(row_counts.values()),
        first_day,
    )


def get_partition_row_counts(table: Table) -> dict[Partition, int]:
    """Return row counts per partition, assuming only `load_events` adds to the source table.

    Counts are cached in a metadata file that each load invalidates before writing and refreshes
    afterwards. Data files are only scanned after an interrupted load, or if the table was populated
    another way.
    """
    metadata = storage.read_metadata(table.spark, _row_counts_path(table))
    if not metadata:
        table.finish_rewrite()
        return _count_rows(table, table.partitions())
    return {
        tuple(d and date.fromisoformat(d) for d in days): count
        for *days, count in metadata["rows"]
    }


def publish_source(table: Table, name: str) -> None:
    """Register a source table's current state and description in the catalog, e.g. as `raw.events`."""
    database = name.rpartition(".")[0]
    if database:
        create_database(table.spark, database, table.path.rpartition("/")[0] or ".")
    table.register(name, get_partition_row_counts(table))


def read_packs(
    store: PackStore,
    days: Sequence[date],
    event_types: Sequence[str],
    with_payload: bool = True,
) -> DataFrame:
    """Read events from the packs for the given days and types, with the pack name as `file_name`.

    A missing pack fails immediately. Packs should contain only valid lines, so an invalid line
    fails the read.
    """
    lines = store.read((event_type, day) for event_type in event_types for day in days)
    with_file_name = lines.withColumn("file_name", pack_name("type", "file_date")).drop(
        "type"
    )
    return require_valid_lazily(parse_and_validate_lines(with_file_name, with_payload))


def load_packs(
    store: PackStore,
    days: Sequence[date],
    event_types: Sequence[str],
    table: Table,
    mode: str = "replace",
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Load the packs for the given days and types. The table is unchanged if any pack is missing."""
    return load_events(
        read_packs(store, days, event_types), days, table, mode, loaded_at
    )


def _count_rows(
    table: Table, partitions: Collection[Partition]
) -> dict[Partition, int]:
    row_counts = table.read(partitions).groupBy(*table.partition_by).count().collect()
    return dict.fromkeys(partitions, 0) | {
        tuple(values): count for *values, count in row_counts
    }


def _row_counts_path(table: Table) -> str:
    return f"{table.path}/_row_counts.json"
