"""Strict string casts, built as SQL fragments that can be nested in larger expressions.

Spark's built-in casts are too lenient for ingestion: they trim whitespace and parse "2025" as a
timestamp. These functions accept only the documented formats.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, LongType, StringType, TimestampNTZType

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# An ISO 8601 date or timestamp; the group captures everything before the time zone suffix.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?))"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def try_cast_string(expr: str, data_type: DataType) -> str:
    """Return SQL that casts the string expression `expr` to `data_type`, or null if invalid.

    Timestamps keep their local time; any time zone offset is dropped.
    """
    if isinstance(data_type, StringType):
        return expr
    if isinstance(data_type, LongType):
        expr = f"IF({expr} RLIKE r'{INTEGER_PATTERN}', {expr}, NULL)"
    elif isinstance(data_type, TimestampNTZType):
        expr = (
            f"replace(regexp_extract({expr}, r'{ISO_TIMESTAMP_PATTERN}', 1), ',', '.')"
        )
    return f"try_cast({expr} AS {data_type.simpleString()})"


def is_invalid_cast(expr: str, data_type: DataType) -> str:
    """Return a SQL predicate that is true when `expr` is non-null but fails `try_cast_string`."""
    return f"({expr} IS NOT NULL AND {try_cast_string(expr, data_type)} IS NULL)"
