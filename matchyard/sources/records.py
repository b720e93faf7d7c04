"""Parse JSON arrays of records against a declared schema and report schema violations.

On its own, `from_json` silently turns a malformed value into null, or an object into a string, so
every leaf is parsed as a string and then validated. Most bodies pass on this fast path. Only suspect
bodies are reparsed as VARIANT, which retains enough information to identify the error, if any.

On both paths a scalar's text comes from `from_json`, which formats a number with a fraction or an
exponent as a double: `10.0` is unchanged and `1e2` becomes `100.0`. An integer must be digits with
an optional sign, quoted or unquoted, so neither of those is a valid integer.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from matchyard.functions.conversion import is_invalid_cast
from matchyard.functions.json_values import (
    is_object,
    parse_variant_array,
    parse_typed_array,
)

OK = "ok"


def with_parsed(df: DataFrame, body: Column) -> DataFrame:
    """Add a `parsed` column holding the result of `parse_variant_array` on `body`."""
    return df.withColumn("parsed", parse_variant_array(body))


def parse_records(
    df: DataFrame,
    body: Column,
    record_schema: StructType,
    array_limits: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add a `verdict` on whether `body` is an array of objects and, if so, its `records` and `fault`.

    `records` follows `record_schema`, with string leaves and null where the structure does not match.
    `fault` is the first schema violation, or null. For arrays named in `array_limits`, only that
    many leading elements are validated.

    Materialize the result before filtering on it, or Spark will push the filter down and parse again.
    """
    string_schema = _with_string_leaves(record_schema)
    fast_path_records = F.col("plain")
    elements = F.col("parsed.elements")
    is_valid = F.expr(_is_valid_sql("read", ArrayType(record_schema)))
    verdict = (
        F.when(fast_path_records.isNotNull(), OK)
        .when(~F.col("parsed.is_json"), "invalid_json")
        .when(elements.isNull(), "not_a_list")
        .when(F.forall(elements, is_object), OK)
        .otherwise("non_object_record")
    )
    cast_sql = f"try_cast(parsed.elements AS {ArrayType(string_schema).simpleString()})"
    records = F.coalesce(
        fast_path_records,
        F.expr(
            _restore_source_text_sql("doubtful", cast_sql, ArrayType(record_schema))
        ),
    )
    return (
        df.withColumn("read", parse_typed_array(body, string_schema))
        .withColumn("plain", F.when(is_valid, F.col("read")))
        .withColumn("doubtful", F.when(fast_path_records.isNull(), body))
        .transform(with_parsed, F.col("doubtful"))
        .withColumn("verdict", verdict)
        .withColumn("records", F.when(F.col("verdict") == OK, records))
        .withColumn(
            "fault", F.expr(_first_record_error_sql(record_schema, array_limits or {}))
        )
        .drop("read", "plain", "doubtful", "parsed")
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _with_string_leaves(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()


def _restore_source_text_sql(
    text_sql: str, cast_sql: str, data_type: DataType, depth: int = 0
) -> str:
    """Rebuild `cast_sql` with leaves from `text_sql`, because VARIANT formats numbers differently."""
    text_var = f"spelled_{depth}"
    value_var = f"value_{depth}"
    if isinstance(data_type, StructType):
        field_exprs = {
            f.name: _restore_source_text_sql(
                f"{text_var}.{f.name}", f"{cast_sql}.{f.name}", f.dataType, depth + 1
            )
            for f in data_type
        }
        fields_sql = f"from_json({text_sql}, '{', '.join(f'{name} string' for name in field_exprs)}')"
        struct_sql = f"struct({', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())})"
        return f"IF({cast_sql} IS NULL, NULL, transform(array({fields_sql}), {text_var} -> {struct_sql})[0])"
    if isinstance(data_type, ArrayType):
        element_sql = _restore_source_text_sql(
            text_var, value_var, data_type.elementType, depth + 1
        )
        array_sql = f"from_json({text_sql}, 'array<string>')"
        return f"zip_with({cast_sql}, {array_sql}, ({value_var}, {text_var}) -> {element_sql})"
    return text_sql


def _looks_nested_sql(text_sql: str) -> str:
    return f"(startswith({text_sql}, '{{') OR startswith({text_sql}, '['))"


def _is_valid_sql(decoded_sql: str, data_type: DataType) -> str:
    """Build a SQL predicate for whether a successfully parsed value is valid without a VARIANT check."""
    if isinstance(data_type, StructType):
        return " AND ".join(
            _is_valid_sql(f"{decoded_sql}.{f.name}", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        null_check = "true" if data_type.containsNull else "entry IS NOT NULL"
        predicate = (
            f"entry -> {null_check} AND {_is_valid_sql('entry', data_type.elementType)}"
        )
        return f"forall({decoded_sql}, {predicate}) IS NOT FALSE"
    if isinstance(data_type, StringType):
        return f"{_looks_nested_sql(decoded_sql)} IS NOT TRUE"
    return f"NOT {is_invalid_cast(decoded_sql, data_type)}"


def _first_record_error_sql(
    record_schema: StructType, array_limits: Mapping[str, int]
) -> str:
    error_sql = _value_error_sql(
        _DecodedValue("record", "element"), record_schema, array_limits
    )
    errors_sql = f"zip_with(records, parsed.elements, (record, element) -> {error_sql})"
    return _first_non_null_sql(
        f"transform({errors_sql}, (fault, place) -> 'record ' || place || ': ' || fault)"
    )


@dataclass(frozen=True)
class _DecodedValue:
    """SQL references to the value at `path` in a decoded `struct` and in its source `variant`."""

    struct: str
    variant: str
    path: str = ""
    label: str = ""

    def member(self, name: str) -> _DecodedValue:
        label = f"{self.label}.{name}".lstrip(".")
        return _DecodedValue(self.struct, self.variant, f"{self.path}.{name}", label)

    @property
    def decoded(self) -> str:
        return self.struct + self.path

    def original(self, as_type: str = "variant") -> str:
        return f"try_variant_get({self.variant}, '${self.path}', '{as_type}')"

    def complain_if(self, condition: str, message: str) -> str:
        return f"IF({condition}, '{self.label} {message}', NULL)"


def _value_error_sql(
    value: _DecodedValue, data_type: DataType, array_limits: Mapping[str, int]
) -> str:
    """Build SQL that returns a value's validation error, or null if it is valid."""
    if isinstance(data_type, StructType):
        field_errors = [
            _value_error_sql(value.member(field.name), field.dataType, array_limits)
            for field in data_type
        ]
        return _container_error_sql(
            value, "an object", f"coalesce({', '.join(field_errors)})"
        )
    if isinstance(data_type, ArrayType):
        return _container_error_sql(
            value,
            "a list",
            _first_non_null_sql(_element_errors_sql(value, data_type, array_limits)),
        )
    if isinstance(data_type, StringType):
        is_not_string = f"schema_of_variant({value.original()}) != 'STRING'"
        return value.complain_if(
            f"{_looks_nested_sql(value.decoded)} AND {is_not_string}", "is not a scalar"
        )
    cast_fails = is_invalid_cast(value.decoded, data_type)
    return value.complain_if(cast_fails, f"is not a {data_type.simpleString()}")


def _container_error_sql(
    value: _DecodedValue, expected_kind: str, nested_error_sql: str
) -> str:
    is_present = f"{value.original('string')} IS NOT NULL"
    type_error_sql = value.complain_if(is_present, f"is not {expected_kind}")
    return f"IF({value.decoded} IS NULL, {type_error_sql}, {nested_error_sql})"


def _element_errors_sql(
    value: _DecodedValue, array_type: ArrayType, array_limits: Mapping[str, int]
) -> str:
    element = _DecodedValue(
        f"{value.struct}_entry", f"{value.variant}_entry", label=f"{value.label}[]"
    )
    error_sql = _value_error_sql(element, array_type.elementType, array_limits)
    if not array_type.containsNull:
        error_sql = f"coalesce({error_sql}, {element.complain_if(f'{element.decoded} IS NULL', 'is null')})"
    arrays_sql = f"{value.decoded}, {value.original('array<variant>')}"
    errors_sql = (
        f"zip_with({arrays_sql}, ({element.struct}, {element.variant}) -> {error_sql})"
    )
    return (
        f"slice({errors_sql}, 1, {array_limits[value.label]})"
        if value.label in array_limits
        else errors_sql
    )


def _first_non_null_sql(errors_sql: str) -> str:
    return f"get(filter({errors_sql}, fault -> fault IS NOT NULL), 0)"
