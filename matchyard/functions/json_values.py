"""Strict JSON parsing, with accessors that distinguish missing, null and wrongly typed values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unread",
}


def parse_typed_array(text: Column, record_schema: StructType) -> Column:
    """Parse `text` as an array of `record_schema`, returning null unless it conforms exactly.

    The first field of `record_schema` must be a string. The parser streams over the text and skips
    undeclared fields, so it is several times cheaper than `parse_variant_array`, but it cannot
    report why parsing failed. It uses the same hash sentinel to detect trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    first_field = record_schema.names[0]
    wrapped_json = F.concat(
        F.lit('{"_lists":['),
        text,
        F.lit(f',[{{"{first_field}":'),
        sentinel,
        F.lit("}]]}"),
    )
    schema = (
        StructType()
        .add("_lists", ArrayType(ArrayType(record_schema)))
        .add("_unread", "string")
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        records = F.get(parsed["_lists"], 0)
        trailer = F.get(parsed["_lists"], 1)
        is_valid = parsed["_unread"].isNull() & (
            F.get(trailer, 0)[first_field] == sentinel
        )
        return F.when(is_valid & F.forall(records, F.isnotnull), records)

    return _evaluate_once(
        F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), validate_and_unwrap
    )


def parse_variant_array(text: Column) -> Column:
    """Parse `text` into `struct<is_json boolean, elements array<variant>>`.

    `is_json` is true only for exactly one complete JSON value, and `elements` is set only if that
    value is an array. Spark's parser ignores trailing content after the first value, so the text
    is wrapped in an array with its hash appended as a sentinel. The sentinel is the second
    element only if the text is a single value with no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped_variant = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def validate_and_unwrap(parsed: Column) -> Column:
        is_json = F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(sentinel)
        elements = F.when(is_json, F.try_variant_get(parsed, "$[0]", "array<variant>"))
        return F.struct(is_json.alias("is_json"), elements.alias("elements"))

    return _evaluate_once(wrapped_variant, validate_and_unwrap)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` to a lambda variable so Spark evaluates it once."""
    return F.transform(F.array(value), func)[0]


def member(value: Column, *path: str) -> Column:
    """Return the value at `path`, or SQL null if a key is missing or a parent is not an object."""
    return F.try_variant_get(
        value, "$" + "".join(f"['{key}']" for key in path), "variant"
    )


def object_to_map(value: Column) -> Column:
    """Convert a JSON object to a map, returning null for any other value."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "struct<_: boolean>").isNotNull()


def is_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<struct<_: boolean>>").isNotNull()


def json_type(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number'; SQL null if missing."""
    # Check objects and arrays first because inferring their schema is expensive.
    return (
        F.when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(F.is_variant_null(value), "null")
        .when(F.schema_of_variant(value) == "STRING", "string")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def get_string_or_default(
    value: Column, path: Sequence[str], default: str | None
) -> Column:
    """Return the string at `path`, or `default` if the path does not exist.

    An explicit JSON null stays null. Other non-string values are serialised as compact JSON.
    """
    field_value = member(value, *path)
    return F.when(field_value.isNull(), F.lit(default)).otherwise(
        field_value.cast("string")
    )
