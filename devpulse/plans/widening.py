"""Additive schema evolution for a source table, without reloading historical data."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from devpulse.errors import MissingInputError, SchemaError
from devpulse.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF, with_typed_fields
from devpulse.operators.lines import (
    parse_and_validate_lines,
    collect_file_days,
    filter_invalid_lines,
    filter_valid_lines,
)
from devpulse.plans.landing import get_quarantine_table
from devpulse.session import using_settings
from devpulse.sources import storage
from devpulse.sources.schemas import DAY, EVENT_SCHEMA, build_schema
from devpulse.sources.tables import Table
from devpulse.sources.workspace import cached


def write_schema_file(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write a schema to a file in Spark's JSON format."""
    storage.write_note(spark, path, schema.jsonValue())


def read_schema_file(spark: SparkSession, path: str) -> StructType:
    """Read a schema from a file in Spark's JSON format."""
    schema_json = storage.read_metadata(spark, path)
    if not schema_json:
        raise MissingInputError(f"No schema in {path}")
    return StructType.fromJson(schema_json)


@dataclass(frozen=True)
class EvolvingSource:
    """A table of nested events of all types. New fields are null in previously loaded rows."""

    spark: SparkSession
    root: str

    @property
    def schema(self) -> StructType:
        """The latest (widest) schema version, or the base event schema if none is stored."""
        schema_paths = self._schema_files()
        return (
            read_schema_file(self.spark, max(schema_paths))
            if schema_paths
            else EVENT_SCHEMA
        )

    @property
    def table(self) -> Table:
        schema = build_schema(self.schema, event_date=DAY, file_date=DAY)
        return Table(
            self.spark, f"{self.root}/wide_events", schema, ("event_date", "file_date")
        )

    @property
    def quarantine(self) -> Table:
        return get_quarantine_table(self.spark, f"{self.root}/bad_lines")

    def load(self, lines_df: DataFrame, schema_path: str) -> int:
        """Load (file_name, raw_line) rows with a schema, overwriting data for the same file dates.

        A schema that drops or retypes an existing field is rejected before anything is written.
        Lines are validated against the base event schema only; mistyped added fields become null.
        """
        schema = read_schema_file(self.spark, schema_path)
        incompatible_fields = list(_find_incompatible_fields(self.schema, schema))
        if incompatible_fields:
            raise SchemaError(
                f"{schema_path} drops or retypes {', '.join(incompatible_fields)}"
            )
        parsed_df = parse_and_validate_lines(lines_df.select("file_name", "raw_line"))
        evolved_fields = StructType(
            [field for field in schema if field not in EVENT_SCHEMA.fields]
        )
        events_df = filter_valid_lines(parsed_df)
        if evolved_fields:
            events_df = with_typed_fields(events_df, "raw_line", evolved_fields)
        if schema != self.schema:
            temp_path = f"{self.root}/schemas/_draft.json"
            write_schema_file(self.spark, temp_path, schema)
            version_path = (
                f"{self.root}/schemas/v{len(self._schema_files()) + 1:06d}.json"
            )
            storage.rename(self.spark, temp_path, version_path)

        table = self.table
        with cached(parsed_df), using_settings(self.spark, ALLOW_DUPLICATE_KEYS_CONF):
            days = collect_file_days(parsed_df)
            self.quarantine.replace_partitions(
                filter_invalid_lines(parsed_df), zip(days)
            )
            existing_partitions = [
                partition for partition in table.partitions() if partition[1] in days
            ]
            return table.replace_partitions(events_df, existing_partitions)

    def _schema_files(self) -> list[str]:
        return storage.glob(self.spark, f"{self.root}/schemas/v*.json")


def _find_incompatible_fields(
    current_schema: StructType, new_schema: StructType
) -> Iterator[str]:
    for field in current_schema:
        new_type = (
            new_schema[field.name].dataType if field.name in new_schema.names else None
        )
        if isinstance(new_type, StructType) and isinstance(field.dataType, StructType):
            yield from (
                f"{field.name}.{name}"
                for name in _find_incompatible_fields(field.dataType, new_type)
            )
        elif new_type != field.dataType:
            yield field.name
