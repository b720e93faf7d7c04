"""Compute exact percentiles without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import lookup_join
from matchyard.operators.timeline import Timeline
from matchyard.runtime import spool


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's `row_count` and nearest-rank percentiles of `column`, named `p50` etc.

    Nulls are ignored. Values are pre-aggregated into a histogram before the shuffle, and only the
    histogram is sorted.
    """
    non_null_df = df.filter(f"`{column}` IS NOT NULL")
    histogram = spool(
        non_null_df.groupBy(*keys, column).agg(F.expr("count(*) AS _times"))
    )
    totals = histogram.groupBy(*keys).agg(F.expr("sum(_times) AS row_count"))
    cumulative_counts = (
        Timeline.of(histogram, keys, [column]).running_totals(_reached="_times").rows()
    )
    percentile_exprs = [
        F.expr(
            f"min(IF(_reached * 100 >= row_count * {percentile}, `{column}`, NULL)) AS p{percentile}"
        )
        for percentile in percentiles
    ]
    with_totals = lookup_join(
        cumulative_counts, totals, keys, "inner", nulls_match=True
    )
    return with_totals.groupBy(*keys, "row_count").agg(*percentile_exprs)
