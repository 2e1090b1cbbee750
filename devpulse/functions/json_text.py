"""Strict JSON parsing with Spark's built-in parser.

By default, `from_json` accepts single quotes and `NaN`, ignores content after the first value,
and returns partial results for truncated input. Such input must not be accepted as a valid event.
"""

from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from devpulse.functions.columns import ColumnOrName, evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Session config that makes variants keep the last value of a duplicate key, as other types do.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The sentinel key is random so that input cannot collide with it or forge it.
_END_SENTINEL = f"end_{token_hex(8)}"

# Maps each primitive column type to its compatible variant types.
_COMPATIBLE_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "long": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}

# In well-formed JSON, matches a key with its colon (group 1), a string value (opening quote in
# group 2), or a number (first digit in group 3).
_STRING_BODY = r'(?:[^"\\]++|\\.)*+"'
_KEY_OR_VALUE = rf'("{_STRING_BODY}\s*+:)|("){_STRING_BODY}|-?(\d)[\d.eE+-]*+'


def parse_object(text: ColumnOrName, schema_ddl: str = "") -> Column:
    """Parse text as exactly one JSON object matching `schema_ddl`, or return null.

    The text is wrapped in an array that ends with a sentinel. If the sentinel is not parsed as
    the second and last element, the text was truncated or had trailing content.
    """
    element_ddl = ", ".join(filter(None, [schema_ddl, f"{_END_SENTINEL} boolean"]))
    parsed = from_json(
        concat(lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":true}}]}}')),
        f"items array<struct<{element_ddl}>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def is_valid(result: Column) -> Column:
        items = result["items"]
        return (
            result["damage"].isNull()
            & (size(items) == 2)
            & get(items, 1)[_END_SENTINEL]
        )

    return get(get(F.filter(array(parsed), is_valid), 0)["items"], 0)


def is_object(text: ColumnOrName) -> Column:
    """Return true if the text is exactly one well-formed JSON object."""
    return parse_object(text).isNotNull()


def is_string(value: Column) -> Column:
    """Return true if a variant contains a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_present(value: Column) -> Column:
    """Return true if a variant is neither SQL NULL nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def with_typed_fields(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Add the fields of each JSON object as typed columns. Type mismatches become null.

    Run the plan with `ALLOW_DUPLICATE_KEYS_CONF`, or a duplicate key nulls all fields of its row.
    """
    variant_ddl = ", ".join(f"`{name}` variant" for name in schema.names)
    parsed = df.withColumn(
        _END_SENTINEL, evaluate_once(parse_object(json_col, variant_ddl))
    )
    columns = {
        f.name: _cast_variant(col(_END_SENTINEL)[f.name], f.dataType) for f in schema
    }
    return parsed.withColumns(columns).drop(_END_SENTINEL)


def mask_values(text: ColumnOrName) -> Column:
    """Mask well-formed JSON by emptying string values and truncating numbers to one digit."""
    return regexp_replace(text, _KEY_OR_VALUE, "$1$2$2$3")


def object_entries(masked_json: ColumnOrName) -> Column:
    """Return the (key, value) entries of an object from `mask_values`, keeping the last per key."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        return F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )

    reversed_entries = reverse(
        map_entries(from_json(masked_json, "map<string, string>"))
    )
    return get(transform(array(reversed_entries), deduplicate_keys), 0)


def json_type_of(value: Column) -> Column:
    """Infer the JSON type of an `object_entries` value from its first character."""
    first_char = substring(value, 1, 1)
    return (
        when(value.isNull(), "null")
        .when(first_char == "", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _cast_variant(value: Column, data_type: DataType) -> Column:
    """Recursively cast a variant to `data_type`. Values of an incompatible type become null."""
    if isinstance(data_type, ArrayType):
        return transform(
            value.try_cast("array<variant>"),
            lambda v: _cast_variant(v, data_type.elementType),
        )
    if isinstance(data_type, StructType):
        entries = value.try_cast("map<string, variant>")
        fields = (
            _cast_variant(entries[f.name], f.dataType).alias(f.name) for f in data_type
        )
        return when(entries.isNotNull(), struct(*fields))
    if data_type.typeName() not in _COMPATIBLE_VARIANT_TYPES:
        raise ValueError(f"JSON has no values of the type {data_type.simpleString()}")
    is_compatible = schema_of_variant(value).rlike(
        f"^({_COMPATIBLE_VARIANT_TYPES[data_type.typeName()]})"
    )
    return when(is_compatible, value.try_cast(data_type))
