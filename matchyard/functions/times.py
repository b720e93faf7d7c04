"""Date and `timestamp_ntz` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, comparable with the warehouse's timestamp columns."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def truncate_to_day(column: str) -> Column:
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(truncate_to_day(column), "month")


def seconds_between(start: str, end: str) -> Column:
    """Return `end` minus `start` in whole seconds, rounded towards negative infinity."""
    return F.floor((F.col(end) - F.col(start)).cast("decimal(18, 6)")).cast("bigint")


def add_microseconds(timestamp: Column, microseconds: Column) -> Column:
    return timestamp + microseconds * F.expr("INTERVAL '0.000001' SECOND")
