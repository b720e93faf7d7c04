"""Column expressions shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


def lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, quoting any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def unpack_struct(
    struct_col: str, field_names: Sequence[str], overrides: Mapping[str, Column]
) -> list[Column]:
    """Return the `field_names` of `struct_col` as columns, replaced or extended by `overrides`.

    Operators wrap their input in a struct to avoid name collisions with intermediate columns.
    """
    columns = {
        name.lower(): F.col(struct_col)[name].alias(name) for name in field_names
    }
    columns |= {name.lower(): value.alias(name) for name, value in overrides.items()}
    return list(columns.values())


def document_key() -> Column:
    """Return a join key that identifies a document even if `doc_id` is null or not unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
