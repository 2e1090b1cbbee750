"""Partitioned, file-based tables with idempotent overwrites."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, struct
from pyspark.sql.types import StructField, StructType

from devpulse.errors import DataError
from devpulse.session import limit_listing_parallelism, using_settings
from devpulse.sources import storage
from devpulse.sources.schemas import INSTANT, LONG, build_schema
from devpulse.sources.workspace import MaterializedResult, Workspace

# Partition column values, ordered from the outermost directory to the innermost.
Partition = tuple[date | int | str | None, ...]

# Optional column that assigns rows to output files: at most one file per partition and slot.
FILE_SLOT = "file_slot"

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_VALUE_PARSERS = {
    "date": date.fromisoformat,
    "int": int,
    "bigint": int,
    "string": str,
}

# Write cost depends on file count as well as data size, so even small writes use all cores.
PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


@dataclass(frozen=True)
class Table:
    """A file-based table with an explicit schema. Every write returns the number of rows written.

    Rows within each file are sorted by `sort_by` to enable data skipping on those columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    description: str = ""
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()

    def is_built(self) -> bool:
        """Return whether a write has completed since the table was created or last reset."""
        return storage.exists(self.spark, f"{self.path}/_table.json")

    def stored_description(self) -> str | None:
        """Return the description from the table's metadata file."""
        return storage.read_metadata(self.spark, f"{self.path}/_table.json").get(
            "description"
        )

    def partitions(self, among: Iterable[Partition] | None = None) -> list[Partition]:
        """List existing partitions. If `among` is given, only those partitions are looked up."""
        if among is not None:
            paths = storage.find_existing_paths(
                self.spark, self.path, map(self._name_of, set(among))
            )
        else:
            pattern = "/".join(f"{column}=*" for column in self.partition_by)
            paths = (
                storage.glob(self.spark, f"{self.path}/{pattern}") if pattern else []
            )
        return [self._partition_at(path) for path in paths]

    def folder(self, partition: Partition) -> str:
        """Return the directory path for a partition or partition prefix."""
        return f"{self.path}/{self._name_of(partition)}"

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other files."""
        if partitions is None:
            paths = [self.path] if storage.exists(self.spark, self.path) else []
        else:
            paths = [
                self.folder(partition)
                for partition in self.partitions(among=partitions)
            ]
        if not paths:
            return _create_empty_df(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        with limit_listing_parallelism(self.spark):
            return (
                reader.option("basePath", self.path)
                .load(paths)
                .select(*self.schema.names)
            )

    def files(self) -> DataFrame:
        """Return one row per file: partition columns, `length` in bytes and `written_at`."""
        if not self.partitions():
            partition_columns = StructType(
                [self.schema[name] for name in self.partition_by]
            )
            return _create_empty_df(
                self.spark,
                build_schema(partition_columns, length=LONG, written_at=INSTANT),
            )
        with limit_listing_parallelism(self.spark):
            files_df = self.spark.read.format("binaryFile").load(self.path)
        partition_columns = (
            col(name).cast(self.schema[name].dataType) for name in self.partition_by
        )
        return files_df.select(
            *partition_columns, "length", col("modificationTime").alias("written_at")
        )

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the whole table."""
        row_count, _ = self._write(self._arrange(rows), "overwrite", "static")
        return row_count

    def append(self, rows: DataFrame) -> int:
        """Append rows as new files, creating the table if it does not exist."""
        self.finish_rewrite()
        row_count, _ = self._write(self._arrange(rows), "append", "static")
        return row_count

    def replace_partitions(
        self,
        rows: DataFrame,
        covering: Iterable[Partition] = (),
        in_place: Column | None = None,
    ) -> int:
        """Overwrite the partitions present in `rows`, leaving the others untouched.

        Existing partitions listed in `covering` are truncated if they receive no rows.
        Rows matching `in_place` are assumed to be co-located by partition and are not shuffled.
        """
        return self.load(rows, covering, in_place)[0]

    def load(
        self,
        rows: DataFrame,
        covering: Iterable[Partition] | None,
        in_place: Column | None = None,
    ) -> tuple[int, set[Partition]]:
        """Overwrite partitions as in `replace_partitions`, or append if `covering` is None.

        Returns the row count and the partitions written.
        """
        self.finish_rewrite()
        if covering is None:
            return self._write(self._arrange(rows, in_place), "append", "dynamic")
        return self._publish(self._arrange(rows, in_place), covering)

    def clear(self, partition: Partition) -> None:
        """Truncate a partition, or all partitions under a partition prefix."""
        if not partition:
            raise ValueError("Name a partition, or overwrite the table")
        prefix_columns = self.partition_by[: len(partition)]
        remaining_columns = self.partition_by[len(partition) :]
        writer = self._writer(
            _create_empty_df(self.spark, self.schema).drop(*prefix_columns), "overwrite"
        )
        writer.partitionBy(*remaining_columns).save(
            self.folder(partition), partitionOverwriteMode="static"
        )

    def rewrite_partitions(
        self, rows: DataFrame, covering: Iterable[Partition] = ()
    ) -> int:
        """Overwrite partitions as in `replace_partitions`, using rows derived from this table.

        The rows cannot be recomputed once the overwrite starts, so they are staged first. Call
        `finish_rewrite` before reading the table to compute them. A partition prefix in `covering`
        matches all partitions under it.
        """
        staging_dir = Workspace(self.spark, "rewrite", parent=f"{self.path}/_staged")
        rows.write.parquet(staging_dir / "rows")
        manifest = {
            "stage": staging_dir.name,
            "covering": [self._name_of(p) for p in covering],
        }
        storage.write_note(self.spark, f"{self.path}/_rewrite.json", manifest)
        row_count = self.finish_rewrite()
        staging_dir.remove()
        return row_count

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Rewrite each partition in `rows` by applying `combine` to its existing and new rows.

        `combine` is first applied to the new rows alone, so it must support partial aggregation.
        """
        self.finish_rewrite()
        batch = MaterializedResult(combine(rows))
        affected_partitions = [
            tuple(row)
            for row in batch.rows.select(*self.partition_by).distinct().collect()
        ]
        merged_df = combine(self.read(affected_partitions).unionByName(batch.rows))
        row_count = (
            self.rewrite_partitions(merged_df, affected_partitions)
            if affected_partitions
            else 0
        )
        batch.discard()
        return row_count

    def finish_rewrite(self) -> int:
        """Commit the staged rows of a pending rewrite, if there is one.

        Other writes call this first; otherwise the staged rows would later overwrite their output.
        """
        manifest = storage.read_metadata(self.spark, f"{self.path}/_rewrite.json")
        if not manifest:
            return 0
        staged_df = self.spark.read.parquet(
            f"{self.path}/_staged/{manifest['stage']}/rows"
        )
        target_partitions = set(map(self._partition_at, manifest["covering"]))
        prefixes = {
            values
            for values in target_partitions
            if len(values) < len(self.partition_by)
        }
        for values in prefixes:
            self.clear(values)
        row_count, _ = self._publish(
            self._arrange(staged_df), target_partitions - prefixes
        )
        storage.write_note(self.spark, f"{self.path}/_rewrite.json", {})
        return row_count

    def register(
        self, table_name: str, partitions: Iterable[Partition] | None = None
    ) -> None:
        """Register or refresh this table in the session catalog as `table_name`.

        An entry with a different location, description or schema is recreated without touching any
        files. Otherwise only partitions are synced; pass all `partitions` to avoid listing them.
        """
        catalog = self.spark.catalog
        definition = self._definition()
        if (
            catalog.tableExists(table_name)
            and self._registered_as(table_name) != definition
        ):
            if catalog.getTable(table_name).tableType != "EXTERNAL":
                raise DataError(
                    f"{table_name} is taken by a table or view that holds its own data"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})
        columns_ddl, location, description = definition
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) "
            f"USING {self.file_format} {partition_clause} COMMENT :description LOCATION :path",
            {"name": table_name, "description": description, "path": location},
        )
        if self.partition_by:
            self._register_partitions(
                table_name, self.partitions() if partitions is None else partitions
            )
        catalog.refreshTable(table_name)

    def _definition(self) -> tuple[str, str, str]:
        data_columns = [
            name for name in self.schema.names if name not in self.partition_by
        ]
        fields = [self.schema[name] for name in (*data_columns, *self.partition_by)]
        return (
            _format_columns_ddl(fields),
            storage.qualify_path(self.spark, self.path),
            self.description,
        )

    def _registered_as(self, table_name: str) -> tuple[str, str, str]:
        describe_rows = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table_name}
        ).collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        location = storage.qualify_path(self.spark, details.get("Location", "/"))
        return (
            _format_columns_ddl(self.spark.table(table_name).schema),
            location,
            details.get("Comment", ""),
        )

    def _register_partitions(
        self, table_name: str, partitions: Iterable[Partition]
    ) -> None:
        partition_rows = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": table_name}
        ).collect()
        registered = {self._partition_at(row[0]) for row in partition_rows}
        stored = set(partitions)
        unregistered = stored - registered
        if (
            not registered
            or registered - stored
            or any(None in values for values in unregistered)
        ):
            with using_settings(
                self.spark, {"spark.sql.hive.gatherFastStats": "false"}
            ):
                self.spark.sql(
                    "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS",
                    {"name": table_name},
                )
        elif unregistered:
            spec_template = ", ".join(
                f"{column} = '{{}}'" for column in self.partition_by
            )
            clauses = " ".join(
                f"PARTITION ({spec_template.format(*values)})"
                for values in unregistered
            )
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD {clauses}", {"name": table_name}
            )

    def _publish(
        self, rows: DataFrame, covering: Iterable[Partition]
    ) -> tuple[int, set[Partition]]:
        row_count, written_partitions = self._write(rows, "overwrite", "dynamic")
        for partition in self.partitions(among=set(covering) - written_partitions):
            self.clear(partition)
        return row_count, written_partitions

    def _write(
        self, rows: DataFrame, mode: str, overwrite_mode: str
    ) -> tuple[int, set[Partition]]:
        metrics = [count("*").alias("count")]
        if self.partition_by and overwrite_mode == "dynamic":
            metrics.append(collect_set(struct(*self.partition_by)).alias("partitions"))
        observation = Observation()
        rows = rows.observe(observation, *metrics)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        settings = PARALLEL_WRITE_SETTINGS if self.partition_by else {}
        with using_settings(rows.sparkSession, settings):
            writer = self._writer(rows, mode)
            writer.partitionBy(*self.partition_by).save(
                self.path, partitionOverwriteMode=overwrite_mode
            )
        if not self.is_built():
            metadata = {
                "description": self.description,
                "schema": self.schema.simpleString(),
            }
            storage.write_note(self.spark, f"{self.path}/_table.json", metadata)
        write_stats = observation.get
        return write_stats["count"], {
            tuple(values) for values in write_stats.get("partitions", [])
        }

    def _arrange(self, rows: DataFrame, in_place: Column | None = None) -> DataFrame:
        """Cast to the schema and co-locate rows by partition, letting Spark split skewed partitions."""
        columns = [col(f.name).cast(f.dataType) for f in self.schema]
        if in_place is not None:
            shuffled_df = self._arrange(rows.filter(~in_place | in_place.isNull()))
            return rows.filter(in_place).select(*columns).unionByName(shuffled_df)
        if FILE_SLOT in rows.columns:
            return rows.repartition(*self.partition_by, FILE_SLOT).select(*columns)
        if self.partition_by:
            return rows.select(*columns).hint("rebalance", *self.partition_by)
        return rows.select(*columns)

    def _writer(self, rows: DataFrame, mode: str) -> DataFrameWriter:
        return rows.write.format(self.file_format).options(**self.options).mode(mode)

    def _name_of(self, partition: Partition) -> str:
        pairs = zip(self.partition_by[: len(partition)], partition, strict=True)
        return "/".join(
            f"{key}={_NULL_PARTITION_VALUE if value is None else value}"
            for key, value in pairs
        )

    def _partition_at(self, path: str) -> Partition:
        values = []
        for segment in path.split("/")[-len(self.partition_by) :]:
            column, _, raw_value = segment.partition("=")
            parse = _PARTITION_VALUE_PARSERS[
                self.schema[column].dataType.simpleString()
            ]
            values.append(
                None if raw_value == _NULL_PARTITION_VALUE else parse(raw_value)
            )
        return tuple(values)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database in the session catalog if it does not exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": name, "folder": storage.qualify_path(spark, location)},
    )


def _format_columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (lit(None).cast(f.dataType).alias(f.name) for f in schema)
    return spark.range(0).select(*null_columns).limit(0)
