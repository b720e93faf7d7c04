"""Approximate aggregates using mergeable sketches: tasks shuffle fixed-size summaries, not rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.results import sides
from matchyard.functions.times import truncate_to_month, seconds_between
from matchyard.operators.reshape import union_with_source
from matchyard.runtime import shuffle_partitions

# 2^13 registers give distinct counts a standard error of about 1.2%.
HLL_PRECISION = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def estimate_league_team_counts(matches: DataFrame) -> DataFrame:
    """Estimate distinct teams per league and month; a null month marks the all-time total."""
    valid_matches = matches.withColumn(
        "month", truncate_to_month("scheduled_at")
    ).filter(
        "league_id IS NOT NULL AND month IS NOT NULL"
        " AND coalesce(opponent_1_id, opponent_2_id) IS NOT NULL"
    )
    slot_sketches = [
        F.hll_sketch_agg(f"opponent_{slot}_id", HLL_PRECISION) for slot in (1, 2)
    ]
    monthly_sketches = valid_matches.groupBy("league_id", "month").agg(
        F.expr("count(*) AS matches"), F.hll_union(*slot_sketches).alias("teams")
    )
    return (
        monthly_sketches.withColumn("month", F.expr("explode(array(month, NULL))"))
        .groupBy("league_id", "month")
        .agg(
            F.expr("sum(matches) AS matches"),
            F.expr("hll_sketch_estimate(hll_union_agg(teams)) AS approx_teams"),
        )
    )


def estimate_ingest_lag_quantiles(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate ingestion lag quantiles in seconds per raw table and month."""
    timestamps_by_table = {
        name: df.select("modified_at", "ingested_at") for name, df in raw_tables.items()
    }
    timestamps = union_with_source(timestamps_by_table).dropna()
    lags = timestamps.select(
        "table_name",
        truncate_to_month("ingested_at").alias("month"),
        seconds_between("modified_at", "ingested_at").alias("lag"),
    )
    return (
        lags.groupBy("table_name", "month")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(
                f"percentile_approx(lag, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS lags"
            ),
        )
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS lag_p50",
            "lags[1] AS lag_p90",
            "lags[2] AS lag_p99",
        )
    )


def estimate_frequent_teams(
    matches: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return teams that fill at least `share` of all opponent slots, with estimated counts.

    Count error is at most `error` times the total slots; no team below `share - error` is returned.
    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    if not 0 < error < share <= 1:
        raise ValueError(f"need 0 < error < share <= 1, got {error} and {share}")
    # A sketch tracking n items has an error bound of 3.5 / n of the total; target half of `error`.
    max_items_tracked = math.ceil(7 / error)
    cutoff = share - error / 2
    merge_group = F.expr(
        f"spark_partition_id() % {shuffle_partitions(matches.sparkSession)}"
    )
    sketches = (
        sides(matches)
        .withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(
            F.expr("count(*) AS slots"),
            F.expr(f"approx_top_k_accumulate(team_id, {max_items_tracked}) AS sketch"),
        )
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr("sum(slots) AS total_appearances"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))",
            "total_appearances",
        )
        .filter(f"count >= total_appearances * {cutoff}D")
        .toDF("team_id", "approx_appearances", "total_appearances")
    )
