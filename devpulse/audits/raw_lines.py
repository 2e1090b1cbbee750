"""Audits of raw lines before they are loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    inline,
    min_by,
    struct,
    transform,
    when,
)

from devpulse.functions.columns import zero_if_null
from devpulse.functions.file_names import extract_file_day, extract_file_hour
from devpulse.functions.json_text import (
    is_object,
    json_type_of,
    object_entries,
    mask_values,
)
from devpulse.operators.joins import skew_join, not_yet_in
from devpulse.operators.lines import parse_and_validate_lines
from devpulse.sources.schemas import CREATE_EVENT, EVENT_SCHEMA, NESTED_FIELDS
from devpulse.sources.workspace import materialize

_SCHEMA_FIELDS = EVENT_SCHEMA.names + [
    f"{parent}.{child}"
    for parent, children in NESTED_FIELDS.items()
    for child in children
]


def reconcile_line_counts(
    lines: DataFrame, loaded_events: DataFrame, event_type: str = CREATE_EVENT
) -> DataFrame:
    """Count each file's lines by category: invalid, other type, already loaded, duplicate or new.

    For an id not in `loaded_events`, the first line in archive order is new and the rest are duplicates.
    """
    is_invalid = col("reason").isNotNull()
    candidate_id = when(~is_invalid & (col("type") == event_type), col("id"))
    line_counts = materialize(
        parse_and_validate_lines(lines)
        .groupBy("file_name", is_invalid.alias("invalid"), candidate_id.alias("id"))
        .agg(count("*").alias("n"))
    )

    candidates = line_counts.filter(col("id").isNotNull())
    file_order = struct(extract_file_day("file_name"), extract_file_hour("file_name"))
    first_files = candidates.groupBy("id").agg(
        min_by("file_name", file_order).alias("first_file")
    )
    unloaded_counts = (
        skew_join(candidates, not_yet_in(first_files, loaded_events, "id"), "id")
        .groupBy("file_name")
        .agg(
            F.sum("n").alias("n_unloaded"),
            count_if(col("file_name") == col("first_file")).alias("n_new"),
        )
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    file_totals = line_counts.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        count_lines_if(col("invalid")).alias("n_invalid"),
        count_lines_if(col("id").isNotNull()).alias("n_wanted"),
    )
    return file_totals.join(unloaded_counts, "file_name", "left").select(
        "file_name",
        "n_lines",
        "n_invalid",
        (col("n_lines") - col("n_invalid") - col("n_wanted")).alias("n_other_type"),
        (col("n_wanted") - zero_if_null("n_unloaded")).alias("n_loaded"),
        (zero_if_null("n_unloaded") - zero_if_null("n_new")).alias("n_repeated"),
        zero_if_null("n_new").alias("n_new"),
    )


def compute_schema_drift(lines: DataFrame) -> DataFrame:
    """Count lines by file date, field and JSON type.

    Fields are the top-level keys of well-formed objects and the keys nested in repo, org and actor.
    """

    def describe_field(name: Column, value: Column) -> Column:
        return struct(name.alias("field"), json_type_of(value).alias("json_kind"))

    def expand_nested_fields(parent_entry: Column) -> Column:
        key = parent_entry["key"]
        value = parent_entry["value"]
        nested_json = when(
            key.isin(*NESTED_FIELDS) & value.startswith("{"), value
        ).otherwise("{}")
        child_fields = transform(
            object_entries(nested_json),
            lambda entry: describe_field(
                concat_ws(".", key, entry["key"]), entry["value"]
            ),
        )
        return array_append(child_fields, describe_field(key, value))

    # Most lines are identical once values are masked, so aggregate first and parse each shape once.
    fields = array_distinct(
        flatten(transform(object_entries("shape"), expand_nested_fields))
    )
    return (
        lines.filter(is_object("raw_line"))
        .groupBy(
            extract_file_day("file_name").alias("file_date"),
            mask_values("raw_line").alias("shape"),
        )
        .count()
        .select("file_date", "count", inline(fields))
        .groupBy("file_date", "field", "json_kind")
        .agg(F.sum("count").alias("n_lines"))
        .withColumn("in_schema", col("field").isin(_SCHEMA_FIELDS))
    )
