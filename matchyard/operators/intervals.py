"""Count overlapping time intervals with a sweep line over their endpoints, avoiding a self-join.

Intervals are half-open: they include `begin_at` and exclude `end_at`. Empty intervals are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchyard.operators.reshape import unpivot_slots
from matchyard.operators.timeline import Timeline
from matchyard.runtime import spool

_ENDPOINT_SLOTS = [
    {"instant": "begin_at", "begins": "1"},
    {"instant": "end_at", "begins": "0"},
]


def count_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `overlapping`, the number of other intervals with the same key that each row overlaps.

    Rows must be distinct. The count is (started before its end) - (ended by its start) - 1 for itself.
    """
    intervals = spool(intervals.filter("begin_at < end_at"))
    endpoints = unpivot_slots(intervals, intervals.columns, _ENDPOINT_SLOTS)
    running_counts = Timeline.of(endpoints, keys, ["instant", "begins"]).running_totals(
        begun="begins", ended="1 - begins"
    )
    overlap_count = F.expr("sum(IF(begins = 1, -ended, begun)) - 1 AS overlapping")
    return running_counts.rows().groupBy(*intervals.columns).agg(overlap_count)


def daily_peaks(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the start count (`begun`), `peak` concurrency at a start, and `peak_at` per key and `day`.

    Each hour is swept separately and reduced to one row, and only those rows are swept per key. Both
    window sizes are therefore bounded by time, regardless of the number of intervals.
    """
    deltas = (
        unpivot_slots(intervals.filter("begin_at < end_at"), keys, _ENDPOINT_SLOTS)
        .groupBy(*keys, "instant")
        .agg(F.expr("sum(begins) AS begun"), F.expr("sum(2 * begins - 1) AS change"))
        .selectExpr("*", "date(instant) AS day", "hour(instant) AS hour")
    )
    hour_window = Window.partitionBy(*keys, "day", "hour").orderBy("instant")
    hourly_peaks = (
        deltas.withColumn("open", F.sum("change").over(hour_window))
        .groupBy(*keys, "day", "hour")
        .agg(F.expr("sum(change) AS change"), *_peak_aggregates())
    )
    key_window = Window.partitionBy(*keys).orderBy("day", "hour")
    open_before = F.sum("change").over(key_window) - F.col("change")
    return (
        hourly_peaks.withColumn("open_before", open_before)
        .filter("begun > 0")
        .selectExpr(
            *keys, "day", "begun", "open_before - best.fewer AS open", "best.instant"
        )
        .groupBy(*keys, "day")
        .agg(*_peak_aggregates())
        .selectExpr(
            *keys, "day", "begun", "-best.fewer AS peak", "best.instant AS peak_at"
        )
    )


def _peak_aggregates() -> list[Column]:
    return [
        F.expr("sum(begun) AS begun"),
        F.expr("min(struct(-open AS fewer, instant)) FILTER (WHERE begun > 0) AS best"),
    ]
