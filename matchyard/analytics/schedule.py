"""Reports on match scheduling, duration and concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.results import get_match_participants, finished
from matchyard.functions.times import truncate_to_month, seconds_between
from matchyard.operators.intervals import count_overlaps, daily_peaks
from matchyard.operators.numbering import get_page
from matchyard.operators.percentiles import exact_percentiles
from matchyard.schemas import FINISHED

MATCH_LIST_COLUMNS = ("match_id", "match_name", "match_status", "scheduled_at")
TIMING_COLUMNS = (
    "match_status",
    "scheduled_at",
    "begin_at",
    "end_at",
    "videogame_name",
    "number_of_games",
)

# Percentiles to report for each measure.
_PERCENTILES = {"duration": (50, 90, 99), "delay": (50, 90)}


def get_match_page(matches: DataFrame, page: int = 1, per_page: int = 50) -> DataFrame:
    """Return one page of matches, sorted by scheduled time descending."""
    order_by = [F.desc_nulls_last("scheduled_at"), F.asc_nulls_last("match_id")]
    return get_page(matches.select(*MATCH_LIST_COLUMNS), order_by, page, per_page)


def compute_activity_rollup(matches: DataFrame) -> DataFrame:
    """Roll up match and tournament counts from game/league/month (`level` 3) to a grand total (0).

    Matches are pre-aggregated per tournament, so only the aggregates are expanded for each level.
    """
    rollup_cols = ["videogame_name", "league_id", "month"]
    per_tournament = (
        matches.withColumn("month", truncate_to_month("scheduled_at"))
        .groupBy(*rollup_cols, "tournament_id")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"count_if(match_status = '{FINISHED}') AS done"),
        )
    )
    rolled_up = per_tournament.rollup(*rollup_cols).agg(
        F.expr(f"{len(rollup_cols)} - bit_count(grouping_id()) AS level"),
        F.expr("sum(total) AS matches"),
        F.expr("sum(done) AS finished_matches"),
        F.expr("count(DISTINCT tournament_id) AS tournaments"),
    )
    return rolled_up.select(
        "level", *rollup_cols, "matches", "finished_matches", "tournaments"
    )


def compute_timing_percentiles(matches: DataFrame) -> DataFrame:
    """Compute exact match duration and start delay percentiles in seconds per game and format."""
    group_cols = ["videogame_name", "number_of_games"]
    valid_matches = finished(matches).filter(
        "scheduled_at IS NOT NULL AND begin_at <= end_at"
    )
    measures = valid_matches.select(
        *group_cols,
        seconds_between("begin_at", "end_at").alias("duration"),
        seconds_between("scheduled_at", "begin_at").alias("delay"),
    ).unpivot(group_cols, list(_PERCENTILES), "measure", "seconds")
    percentiles = exact_percentiles(
        measures,
        [*group_cols, "measure"],
        "seconds",
        sorted(set().union(*_PERCENTILES.values())),
    )
    pivot_exprs = [
        F.expr(
            f"max(p{percent}) FILTER (WHERE measure = '{measure}') AS {measure}_p{percent}"
        )
        for measure, percents in _PERCENTILES.items()
        for percent in percents
    ]
    return percentiles.groupBy(*group_cols).agg(
        F.expr("max(row_count) AS matches"), *pivot_exprs
    )


def compute_peak_concurrency(matches: DataFrame) -> DataFrame:
    """Compute matches started, peak concurrency and the earliest peak time per game and day."""
    peaks = daily_peaks(matches, ["videogame_name"])
    return peaks.toDF(
        "videogame_name", "begin_date", "matches_begun", "peak_matches", "peak_at"
    )


def find_schedule_overlaps(matches: DataFrame) -> DataFrame:
    """Find each team's matches with overlapping recorded times, with an overlap count for each."""
    team_intervals = get_match_participants(
        matches.filter("match_id IS NOT NULL"), "match_id", "begin_at", "end_at"
    )
    overlaps = count_overlaps(team_intervals, ["team_id"]).filter("overlapping > 0")
    return overlaps.select("team_id", "match_id", "begin_at", "end_at", "overlapping")
