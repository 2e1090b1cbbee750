"""Packs: partition directories of JSON Lines files that store raw lines verbatim."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from devpulse.errors import MissingInputError
from devpulse.sources import storage
from devpulse.sources.schemas import DAY, INT, TEXT, build_schema
from devpulse.sources.tables import Partition, Table


@dataclass(frozen=True)
class PackStore:
    """Packs under one root directory. Large packs span multiple files to allow parallel reads."""

    table: Table

    @classmethod
    def by_day(cls, spark: SparkSession, root: str) -> "PackStore":
        """Return a gzip store for all lines, partitioned by (file_date,)."""
        return cls._keyed_by(spark, root, "gzip", file_date=DAY)

    @classmethod
    def by_type_and_day(cls, spark: SparkSession, root: str) -> "PackStore":
        """Return a gzip store partitioned by (type, file_date)."""
        return cls._keyed_by(spark, root, "gzip", type=TEXT, file_date=DAY)

    @classmethod
    def by_type_and_hour(
        cls, spark: SparkSession, root: str, compression: str
    ) -> "PackStore":
        """Return a store partitioned by (type, file_date, file_hour)."""
        return cls._keyed_by(
            spark, root, compression, type=TEXT, file_date=DAY, file_hour=INT
        )

    @classmethod
    def _keyed_by(
        cls,
        spark: SparkSession,
        root: str,
        compression: str,
        **partition_fields: DataType,
    ) -> "PackStore":
        schema = build_schema(raw_line=TEXT, **partition_fields)
        options = {"compression": compression}
        return cls(
            Table(
                spark,
                root,
                schema,
                tuple(partition_fields),
                file_format="text",
                options=options,
            )
        )

    def write(
        self,
        lines_df: DataFrame,
        partitions: Iterable[Partition],
        from_hour_files: bool = False,
    ) -> int:
        """Overwrite the given packs with `lines_df`. Packs with no lines are created empty.

        Lines read directly from hourly files are already grouped by day and are not shuffled.
        """
        partitions = set(partitions)
        row_count = self.table.replace_partitions(
            lines_df, partitions, in_place=lit(from_hour_files)
        )
        for partition in partitions.difference(self.table.partitions(partitions)):
            storage.write_text(
                self.table.spark, f"{self.table.folder(partition)}/empty.txt", ""
            )
        return row_count

    def read(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given packs with their partition columns. Fails fast if any pack is missing."""
        partitions = set(partitions)
        self.require(partitions)
        return self.table.read(partitions)

    def require(self, partitions: Iterable[Partition]) -> None:
        """Raise `MissingInputError` if any of the given packs is missing."""
        partitions = set(partitions)
        missing_paths = sorted(
            map(
                self.table.folder,
                partitions.difference(self.table.partitions(partitions)),
            )
        )
        if missing_paths:
            raise MissingInputError(f"Pack not found: {', '.join(missing_paths)}")
