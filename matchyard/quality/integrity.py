"""Record consistency and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.results import get_match_participants
from matchyard.operators.joins import lookup_join
from matchyard.operators.reshape import union_with_source, union_all, unpivot_slots
from matchyard.operators.versions import current_rows, version_sort_key
from matchyard.schemas import FINISHED, LEAGUES, MATCHES, ROSTERS, TEAMS, TOURNAMENTS

# Report label -> (referencing table, {foreign key column: referenced table}).
_REFERENCES = {
    "matches": (
        MATCHES,
        {
            "tournament_id": TOURNAMENTS,
            "league_id": LEAGUES,
            "winner_id": TEAMS,
            "opponent_1_id": TEAMS,
            "opponent_2_id": TEAMS,
        },
    ),
    "tournaments": (TOURNAMENTS, {"league_id": LEAGUES}),
    "rosters": (ROSTERS, {"tournament_id": TOURNAMENTS, "team_id": TEAMS}),
}

# A finished match requires a winner only if its number of games is odd, which rules out a draw.
_MATCH_ISSUES = {
    "same_opponents": "opponent_1_id = opponent_2_id",
    "winner_not_opponent": (
        "winner_id IS NOT NULL AND NOT (winner_id <=> opponent_1_id OR winner_id <=> opponent_2_id)"
    ),
    "finished_without_winner": (
        f"match_status = '{FINISHED}' AND winner_id IS NULL AND number_of_games % 2 != 0"
    ),
    "ends_before_begin": "end_at < begin_at",
    "league_differs": "league_id != tournament_league_id",
}


def find_dangling_references(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ids missing from each foreign key's target table, with counts of current rows affected.

    References are aggregated before the join so that frequent ids do not skew it.
    """
    references = []
    for label, (table, foreign_keys) in _REFERENCES.items():
        slots = [
            {
                "reference": f"'{label}.{column}'",
                "target": f"'{target.name}'",
                "missing_id": column,
            }
            for column, target in foreign_keys.items()
        ]
        current_df = current_rows(raw_tables[table.name], table, list(foreign_keys))
        references.append(unpivot_slots(current_df, [], slots, required="missing_id"))
    reference_counts = (
        union_all(references).groupBy("reference", "target", "missing_id").count()
    )
    target_ids = {
        table.name: raw_tables[table.name]
        .selectExpr(f"{table.key[0]} AS missing_id")
        .distinct()
        for table in (LEAGUES, TOURNAMENTS, TEAMS)
    }
    dangling = reference_counts.join(
        union_with_source(target_ids, "target"), ["target", "missing_id"], "left_anti"
    )
    return dangling.selectExpr("reference", "missing_id", "count AS n_rows")


def find_match_issues(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Return one row per inconsistency within a current match or between it and its tournament."""
    leagues = tournaments.selectExpr(
        "tournament_id", "league_id AS tournament_league_id"
    )
    issues = [
        {"issue": f"IF({condition}, '{name}', NULL)"}
        for name, condition in _MATCH_ISSUES.items()
    ]
    flagged = unpivot_slots(
        lookup_join(matches, leagues, ["tournament_id"]),
        ["match_id", "tournament_id"],
        issues,
        "issue",
    )
    return flagged.select("match_id", "issue", "tournament_id")


def reconcile_rosters_with_matches(matches: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return each team's presence (roster, matches or both) and match count per tournament."""
    roster_teams = rosters.selectExpr(*ROSTERS.key, "false AS plays")
    match_teams = get_match_participants(matches, "tournament_id").selectExpr(
        *ROSTERS.key, "true AS plays"
    )
    presence = (
        F.when(F.bool_and("plays"), "played_only")
        .when(F.bool_or("plays"), "both")
        .otherwise("listed_only")
    )
    return (
        union_all([roster_teams, match_teams])
        .dropna()
        .groupBy(*ROSTERS.key)
        .agg(presence.alias("presence"), F.count_if("plays").alias("matches"))
    )


def find_stale_matches(matches: DataFrame) -> DataFrame:
    """Return matches whose current raw row has an older `modified_at` than a previously loaded row."""
    version_order = MATCHES.version_order(["match_status"])
    modified_order = [
        "modified_at",
        *(column for column in version_order if column != "modified_at"),
    ]
    modified_sort_key = F.when(
        F.col("modified_at").isNotNull(), version_sort_key(modified_order)
    )
    return (
        matches.filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(
            F.max(version_sort_key(version_order)).alias("current"),
            F.max(modified_sort_key).alias("newest"),
        )
        .filter("current.modified_at < newest.modified_at")
        .selectExpr(
            "match_id",
            "current.modified_at AS current_modified_at",
            "current.match_status AS current_status",
            "newest.modified_at AS newest_modified_at",
            "newest.match_status AS newest_status",
        )
    )
