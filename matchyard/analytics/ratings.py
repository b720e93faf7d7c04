"""Opponent-adjusted team ratings and the connected components within which they are comparable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.results import OPPONENT_COLUMNS, filter_decided_matches, sides
from matchyard.functions.times import truncate_to_month
from matchyard.operators.graph import connected_components, page_rank
from matchyard.operators.joins import lookup_join
from matchyard.operators.reshape import union_all, unpivot_slots
from matchyard.runtime import iterate, spool

ELO_INITIAL_RATING = 1500
ELO_SCALE = 400
ELO_K_FACTOR = 64


def aggregate_pair_records(matches: DataFrame, *period_cols: str) -> DataFrame:
    """Count decided matches (`played`) and the first opponent's `wins` per period and pair."""
    return (
        filter_decided_matches(matches)
        .groupBy(*period_cols, *OPPONENT_COLUMNS)
        .agg(
            F.expr("count(*) AS played"),
            F.expr("count_if(winner_id = opponent_1_id) AS wins"),
        )
    )


def with_ratings(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add `rating_1` and `rating_2` from `ratings(team_id, rating)`; null for an unknown team."""
    for slot, opponent_col in enumerate(OPPONENT_COLUMNS, start=1):
        matches = lookup_join(
            matches, ratings.toDF(opponent_col, f"rating_{slot}"), [opponent_col]
        )
    return matches


def compute_win_residuals(pair_records: DataFrame, odds: str) -> DataFrame:
    """Compute actual minus expected wins (`surplus`) for both teams in each pair record.

    `odds` is a SQL expression for the odds that the first opponent wins.
    """
    residuals = pair_records.withColumn(
        "gain", F.expr(f"wins - played + played / (1 + {odds})")
    )
    side_projections = [
        {"team_id": "opponent_1_id", "surplus": "gain"},
        {"team_id": "opponent_2_id", "surplus": "-gain"},
    ]
    return unpivot_slots(residuals, ["played"], side_projections)


def update_ratings(
    ratings: DataFrame, pair_records: DataFrame, odds: str, change: str
) -> DataFrame:
    """Add `change` to the `rating` of each team in `pair_records`; other teams are unchanged.

    `odds` is a SQL expression over `rating_1` and `rating_2`. `change` is a SQL expression over a
    team's `rating`, match count (`played`) and win residual (`surplus`).
    """
    totals = (
        union_all(
            [ratings, compute_win_residuals(with_ratings(pair_records, ratings), odds)]
        )
        .groupBy("team_id")
        .agg(
            F.expr("max(rating) AS rating"),
            F.expr("sum(played) AS played"),
            F.expr("sum(surplus) AS surplus"),
        )
    )
    return totals.selectExpr("team_id", f"rating + coalesce({change}, 0) AS rating")


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute Elo ratings, updated at the end of each month using that month's mean win residual.

    Each month depends on the last, so months run sequentially, updating all teams in one batch.
    """
    dated_matches = matches.withColumn(
        "month", truncate_to_month("scheduled_at")
    ).filter("month IS NOT NULL")
    pair_records = spool(
        aggregate_pair_records(dated_matches, "month"), partition_by=["month"]
    )
    months = sorted(
        month for (month,) in pair_records.select("month").distinct().collect()
    )
    team_activity = spool(
        sides(pair_records, "month", "played")
        .groupBy("team_id")
        .agg(
            F.expr("sum(played) AS matches"),
            F.expr("count(DISTINCT month) AS active_months"),
        )
    )

    def apply_monthly_update(ratings: DataFrame, month: date) -> DataFrame:
        return update_ratings(
            ratings,
            pair_records.filter(f"month = DATE '{month}'"),
            odds=f"pow(10, (rating_1 - rating_2) / {ELO_SCALE})",
            change=f"{ELO_K_FACTOR} * surplus / played",
        )

    initial_ratings = team_activity.selectExpr(
        "team_id", f"double({ELO_INITIAL_RATING}) AS rating"
    )
    return iterate(initial_ratings, apply_monthly_update, months).join(
        team_activity, "team_id"
    )


def compute_team_page_rank(matches: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on a graph with one loser-to-winner edge per decided match."""
    edges = filter_decided_matches(matches).selectExpr(
        "IF(winner_id = opponent_1_id, opponent_2_id, opponent_1_id) AS source",
        "winner_id AS target",
        "1 AS weight",
    )
    return page_rank(edges, iterations).toDF("team_id", "score", "wins", "losses")


def find_team_components(matches: DataFrame) -> DataFrame:
    """Assign each team to its connected component (`circuit_id`) in the match graph."""
    edges = matches.select(*OPPONENT_COLUMNS).toDF("a", "b")
    return connected_components(edges).toDF("team_id", "circuit_id", "circuit_size")
