"""Reports on tournaments and leagues. `activity` is the tournament activity mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.results import get_team_results
from matchyard.analytics.teams import aggregate_results
from matchyard.operators.joins import lookup_join
from matchyard.operators.sets import find_similar_sets
from matchyard.plans.marts import MATCH_COUNTS, match_counts
from matchyard.runtime import spool


def get_tournament_teams(rosters: DataFrame) -> DataFrame:
    """Return the distinct non-null (tournament, team) pairs across all roster records."""
    return rosters.select("tournament_id", "team_id").dropna().distinct()


def compute_standings(matches: DataFrame) -> DataFrame:
    """Rank the teams in each tournament by wins; tied teams share a rank.

    Ranks are computed per distinct win count, which has low cardinality even in large tournaments,
    and then joined back to the teams.
    """
    team_results = get_team_results(
        matches.filter("tournament_id IS NOT NULL"), "tournament_id"
    )
    team_stats = spool(aggregate_results(team_results, "tournament_id", "team_id"))
    tournament_window = "PARTITION BY tournament_id"
    ranks = (
        team_stats.groupBy("tournament_id", "wins")
        .agg(F.expr("count(*) AS teams"))
        .selectExpr(
            "tournament_id",
            "wins",
            f"sum(teams) OVER ({tournament_window} ORDER BY wins DESC) - teams + 1 AS place",
            f"sum(teams) OVER ({tournament_window}) AS field_size",
        )
    )
    return lookup_join(team_stats, ranks, ["tournament_id", "wins"], "inner")


def compute_size_distribution(activity: DataFrame) -> DataFrame:
    """Count tournaments and matches by game and team count, with per-game tournament shares."""
    size_counts = activity.groupBy("videogame_name", "team_count").agg(
        F.expr("count(*) AS tournaments"), F.expr("sum(total_matches) AS total_matches")
    )
    return size_counts.selectExpr(
        "*",
        "tournaments / sum(tournaments) OVER (PARTITION BY videogame_name) AS share",
    )


def get_most_active_tournaments(activity: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` tournaments per game, ranked by match count and then team count.

    Each task shuffles only its local top rows.
    """
    order_by = "total_matches DESC, team_count DESC, tournament_id"
    ranked = activity.filter("tournament_id IS NOT NULL").selectExpr(
        "videogame_name",
        f"row_number() OVER (PARTITION BY videogame_name ORDER BY {order_by}) AS place",
        "tournament_id",
        "tournament_name",
        "league_name",
        "total_matches",
        "team_count",
    )
    return ranked.filter(f"place <= {top_n}")


def summarize_leagues(
    leagues: DataFrame, tournaments: DataFrame, matches: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Count tournaments, distinct teams and matches for each league."""
    league_totals = (
        tournaments.join(match_counts(matches), "tournament_id", "left")
        .groupBy("league_id")
        .agg(
            F.expr("count(*) AS tournaments"),
            *[F.expr(f"sum({name}) AS {name}") for name in MATCH_COUNTS],
            F.expr("max(begin_at) AS last_begin_at"),
        )
    )
    league_lookup = tournaments.select("tournament_id", "league_id")
    team_counts = (
        lookup_join(
            get_tournament_teams(rosters), league_lookup, ["tournament_id"], "inner"
        )
        .groupBy("league_id")
        .agg(F.expr("count(DISTINCT team_id) AS distinct_teams"))
    )
    count_cols = ["tournaments", "distinct_teams", *MATCH_COUNTS]
    return (
        leagues.join(league_totals, "league_id", "left")
        .join(team_counts, "league_id", "left")
        .select("league_id", "league_name", *count_cols, "last_begin_at")
        .fillna(0, subset=count_cols)
    )


def find_similar_tournaments(
    rosters: DataFrame, threshold: float = 0.6, min_teams: int = 4
) -> DataFrame:
    """Find all tournament pairs whose team sets have Jaccard similarity of at least `threshold`."""
    similar_pairs = find_similar_sets(
        get_tournament_teams(rosters).toDF("owner", "member"), threshold, min_teams
    )
    return similar_pairs.toDF(
        "tournament_a_id", "tournament_b_id", "shared_teams", "similarity"
    )
