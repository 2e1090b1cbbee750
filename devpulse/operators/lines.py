"""Parsing and validation of raw lines against the event schema."""

from collections.abc import Iterable
from datetime import date
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    from_json,
    isnull,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from devpulse.errors import InvalidLineError
from devpulse.functions.columns import all_not_null, evaluate_once
from devpulse.functions.dates import utc_day
from devpulse.functions.file_names import extract_file_day
from devpulse.functions.json_text import is_present, is_object, is_string, parse_object
from devpulse.operators.events import (
    validate_event_types,
    collect_distinct_days,
    filter_by_event_types,
)
from devpulse.sources.schemas import EVENT_SCHEMA, NESTED_FIELDS

# Schema used to parse events. String fields are read as variants to preserve their JSON type: a
# string column would also accept a number or an object as its raw text.
_EVENT_FIELDS = """
    id variant, created_at string, type variant,
    repo struct<name variant, id bigint>,
    org struct<login variant, id bigint>,
    actor struct<login variant, id bigint>
"""
_TEXT_FIELDS = ("type", "repo.name", "org.login", "actor.login")
_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def parse_and_validate_lines(lines: DataFrame, with_payload: bool = False) -> DataFrame:
    """Parse each `raw_line` once and add the event columns, `file_date` and `reason`.

    `reason` is null for a valid line. Otherwise it is the first match among `blank`, `not_object`
    (not exactly one well-formed JSON object), `bad_field` (a type mismatch or an invalid
    timestamp), `no_type`, `no_id` and `no_created_at`. Unknown keys are allowed.
    """
    if "file_date" not in lines.columns:
        lines = lines.withColumn("file_date", extract_file_day("file_name"))
    schema_ddl = _EVENT_FIELDS + (", payload string" if with_payload else "")
    parsed = lines.withColumn(
        "parsed", evaluate_once(parse_object("raw_line", schema_ddl))
    )
    # Keep these outside `evaluate_once` so that jobs that only route lines never decode them.
    detail_cols = [
        *map(_cast_field, NESTED_FIELDS),
        *(["parsed.payload"] if with_payload else []),
    ]
    return (
        parsed.withColumn("identity", evaluate_once(_required_fields_struct()))
        .select(*lines.columns, "parsed", "identity.*", *detail_cols)
        .withColumns(
            {"event_date": utc_day("created_at"), "reason": _rejection_reason()}
        )
        .drop("parsed")
    )


def parse_valid_lines_of_types(
    lines: DataFrame, event_types: Iterable[str]
) -> DataFrame:
    """Parse and return the valid lines of the given event types, for jobs that need no others.

    A matching line must contain the type name or a Unicode escape for one of its characters.
    Prefiltering on those substrings is much cheaper than parsing every line.
    """
    types = validate_event_types(event_types)
    prefilters = (
        col("raw_line").contains(substring) for substring in (*types, "\\u00")
    )
    return filter_by_event_types(
        filter_valid_lines(
            parse_and_validate_lines(lines.filter(reduce(or_, prefilters)))
        ),
        *types,
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return parsed_lines.filter(col("reason").isNull()).drop("reason")


def filter_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation and should be quarantined."""
    event_cols = [*EVENT_SCHEMA.names, "payload", "event_date"]
    return parsed_lines.filter(col("reason").isNotNull()).drop(*event_cols)


def clear_valid_raw_lines(parsed_lines: DataFrame) -> DataFrame:
    """Set `raw_line` to null for valid lines, which halves the data to cache."""
    return parsed_lines.withColumn(
        "raw_line", when(col("reason").isNotNull(), col("raw_line"))
    )


def require_valid(parsed_lines: DataFrame) -> None:
    """Enforce strict mode: if any line is invalid, raise an error naming its file."""
    invalid_row = (
        filter_invalid_lines(parsed_lines).select("file_name", "reason").first()
    )
    if invalid_row:
        raise InvalidLineError(
            f"{invalid_row.file_name} holds an invalid line: {invalid_row.reason}"
        )


def require_valid_lazily(parsed_lines: DataFrame) -> DataFrame:
    """Enforce strict mode without an extra scan by failing any task that reads an invalid line."""
    error_message = format_string("%s holds an invalid line: %s", "file_name", "reason")
    return parsed_lines.filter(
        assert_true(col("reason").isNull(), error_message).isNull()
    ).drop("reason")


def collect_file_days(lines: DataFrame) -> list[date]:
    """Collect the distinct dates of the hourly files that the lines came from."""
    file_names = lines.select("file_name").distinct()
    return collect_distinct_days(
        file_names.select(extract_file_day("file_name").alias("day")), "day"
    )


@cache
def _required_fields_struct() -> Column:
    return struct(
        _parse_event_id(col("parsed.id")).alias("id"),
        _parse_event_time(col("parsed.created_at")).alias("created_at"),
        _cast_field("type"),
    )


def _cast_field(name: str) -> Column:
    return col(f"parsed.{name}").try_cast(EVENT_SCHEMA[name].dataType).alias(name)


def _parse_event_id(value: Column) -> Column:
    """Return the id as a string. Rare integer ids are re-parsed to keep their original digits."""
    raw_id = from_json("raw_line", "id string")["id"]
    digits = nullif(regexp_extract(raw_id, r"\A-?\d+\z", 0), lit(""))
    return when(is_string(value), value.cast("string")).when(is_present(value), digits)


def _parse_event_time(value: Column) -> Column:
    return when(value.rlike(_TIME_PATTERN), value.try_cast("timestamp"))


@cache
def _rejection_reason() -> Column:
    text_fields = (col(f"parsed.{name}") for name in _TEXT_FIELDS)
    bad_field_conditions = [
        *(is_present(field) & ~is_string(field) for field in text_fields),
        is_present(col("parsed.id")) & isnull("id"),
        all_not_null("parsed.created_at") & isnull("created_at"),
    ]
    parse_failure_reason = (
        when(col("raw_line").rlike(r"\A[ \t]*\z"), "blank")
        .when(is_object("raw_line"), "bad_field")
        .otherwise("not_object")
    )
    return (
        when(col("parsed").isNull(), parse_failure_reason)
        .when(reduce(or_, bad_field_conditions), "bad_field")
        .when(col("type").isNull(), "no_type")
        .when(col("id").isNull(), "no_id")
        .when(col("created_at").isNull(), "no_created_at")
    )
