"""Entity resolution for clubs that the source has registered under multiple team ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchyard.analytics.results import sides
from matchyard.functions.names import name_key, spelling_key, stem_key
from matchyard.operators.graph import connected_components
from matchyard.operators.joins import semi_join, anti_join, lookup_join
from matchyard.operators.reshape import union_all
from matchyard.operators.sets import join_common_members
from matchyard.operators.versions import current_rows
from matchyard.runtime import run_concurrently, spool
from matchyard.schemas import TEAMS

_SECONDARY_MATCH_COLUMNS = ("team_slug", "team_acronym", "team_location")


def find_duplicate_names(teams: DataFrame) -> DataFrame:
    """Return current teams with duplicate names, ignoring case and extra whitespace."""
    normalized = teams.select(
        "team_id", "team_name", name_key(F.col("team_name")).alias("name_key")
    )
    valid_teams = spool(normalized.filter("team_id IS NOT NULL AND name_key != ''"))
    return _filter_shared_keys(valid_teams, "name_key")


def _filter_shared_keys(teams: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs more than once, adding `first_team_id` and `group_size`."""
    groups = teams.groupBy(key).agg(
        F.min("team_id").alias("first_team_id"), F.count("*").alias("group_size")
    )
    return lookup_join(teams, groups.filter("group_size > 1"), [key], "inner")


def resolve_clubs(
    raw_teams: DataFrame,
    matches: DataFrame,
    rosters: DataFrame,
    max_group_size: int = 6,
) -> DataFrame:
    """Map every team id to a canonical `club_id`, the smallest team id of the same club.

    A matching name alone is not enough. Two ids are linked if they share one of these match keys:

    * a normalized current or historical name, from the team table or a roster, combined with a
      current or historical slug, acronym or location;
    * the current name without stop words, the location, and a common opponent;
    * the current name, slug, acronym and location, regardless of how many ids share them.

    The first two rules skip high-frequency keys, where more than `max_group_size` ids share the
    name and slug or acronym, or the name stem and location. When location is the only supporting
    attribute, the name itself must be within that limit, since unrelated teams with the same name
    often share a location. Keys shared by two opponents are dropped, as a club cannot play itself.

    Links are transitive, which tracks a club across rebrands. If a cluster contains two opponents,
    those two ids become singletons and the remaining ids keep their links.
    """
    valid_teams = raw_teams.filter("team_id IS NOT NULL")
    matchups = (
        sides(matches).filter("team_id != opponent_id").select("team_id", "opponent_id")
    )
    inputs = {
        "teams": current_rows(
            valid_teams, TEAMS, ["team_name", *_SECONDARY_MATCH_COLUMNS]
        ),
        "meetings": matchups.distinct(),
    }
    jobs = {name: partial(spool, df) for name, df in inputs.items()}
    teams, matchups = run_concurrently(raw_teams.sparkSession, jobs).values()

    name_keys = _name_match_keys(valid_teams, rosters, max_group_size)
    opponent_keys = _opponent_match_keys(teams, matchups, max_group_size)
    all_keys = union_all([name_keys, opponent_keys, _registration_match_keys(teams)])
    match_keys = spool(_filter_shared_keys(spool(all_keys), "clue"))
    opponent_pairs = spool(_candidate_opponent_pairs(matchups, match_keys))
    valid_keys = spool(
        anti_join(
            match_keys, _keys_shared_by_opponents(match_keys, opponent_pairs), ["clue"]
        )
    )
    clubs = _cluster_by_match_keys(valid_keys)
    conflicting_ids = spool(_find_same_club_opponents(clubs, opponent_pairs))
    if not conflicting_ids.isEmpty():
        clubs = _cluster_by_match_keys(
            anti_join(valid_keys, conflicting_ids, ["team_id"])
        )
    return teams.join(clubs, "team_id", "left").selectExpr(
        "team_id",
        "team_name",
        "coalesce(club_id, team_id) AS club_id",
        "coalesce(club_size, 1) AS club_size",
    )


def _cluster_by_match_keys(match_keys: DataFrame) -> DataFrame:
    """Cluster team ids, linking each to the smallest id per match key to avoid pairwise edges."""
    edges = _filter_shared_keys(match_keys.select("team_id", "clue"), "clue")
    clubs = connected_components(edges.selectExpr("team_id AS a", "first_team_id AS b"))
    return spool(clubs.toDF("team_id", "club_id", "club_size"))


def _match_key_part(column: str) -> Column:
    return F.concat(
        F.lit(f" {column} "), F.nullif(spelling_key(F.col(column)), F.lit(""))
    )


def _name_match_keys(
    raw_teams: DataFrame, rosters: DataFrame, max_group_size: int
) -> DataFrame:
    names = union_all(df.select("team_id", "team_name") for df in (raw_teams, rosters))
    normalized = names.distinct().select(
        "team_id", spelling_key(F.col("team_name")).alias("name")
    )
    valid_names = spool(
        normalized.filter("team_id IS NOT NULL AND name != ''").distinct()
    )
    shared_names = _filter_shared_keys(valid_names, "name")

    signal_col = F.explode(
        F.array_compact(F.array(*map(_match_key_part, _SECONDARY_MATCH_COLUMNS)))
    ).alias("signal")
    signals = (
        raw_teams.select("team_id", *_SECONDARY_MATCH_COLUMNS)
        .distinct()
        .select("team_id", signal_col)
    )
    candidates = shared_names.join(signals.distinct(), "team_id")
    within_limit = F.col("group_size") <= max_group_size
    eligible = candidates.filter(
        within_limit | ~F.col("signal").startswith(" team_location ")
    )
    match_keys = spool(eligible.selectExpr("team_id", "name || signal AS clue"))
    return (
        _filter_shared_keys(match_keys, "clue")
        .filter(within_limit)
        .select("team_id", "clue")
    )


def _registration_match_keys(teams: DataFrame) -> DataFrame:
    composite_key = F.concat(
        *map(_match_key_part, ("team_name", *_SECONDARY_MATCH_COLUMNS))
    )
    return teams.select("team_id", composite_key.alias("clue")).filter(
        "clue IS NOT NULL"
    )


def _opponent_match_keys(
    teams: DataFrame, matchups: DataFrame, max_group_size: int
) -> DataFrame:
    stem = F.nullif(stem_key(F.col("team_name")), F.lit(""))
    location = F.nullif(F.upper(F.trim("team_location")), F.lit(""))
    blocking_keys = teams.select(
        "team_id", F.concat(stem, F.lit(" "), location).alias("local_name")
    )
    eligible = _filter_shared_keys(blocking_keys.dropna(), "local_name").filter(
        F.col("group_size") <= max_group_size
    )
    return lookup_join(matchups, eligible, ["team_id"], "inner").selectExpr(
        "team_id", "concat_ws(' ', local_name, opponent_id) AS clue"
    )


def _candidate_opponent_pairs(matchups: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Return opponent pairs where both teams have match keys; `small` is the one with fewer."""
    key_counts = match_keys.groupBy("team_id").count()
    pairs = lookup_join(
        matchups, key_counts.toDF("team_id", "own"), ["team_id"], "inner"
    )
    pairs = lookup_join(
        pairs, key_counts.toDF("opponent_id", "other"), ["opponent_id"], "inner"
    )
    has_fewer_keys = "own < other OR (own = other AND team_id < opponent_id)"
    return pairs.filter(has_fewer_keys).selectExpr(
        "team_id AS small", "opponent_id AS large"
    )


def _keys_shared_by_opponents(
    match_keys: DataFrame, opponent_pairs: DataFrame
) -> DataFrame:
    memberships = match_keys.selectExpr("team_id AS owner", "clue AS member")
    return (
        join_common_members(opponent_pairs, memberships)
        .selectExpr("member AS clue")
        .distinct()
    )


def _find_same_club_opponents(clubs: DataFrame, opponent_pairs: DataFrame) -> DataFrame:
    memberships = clubs.selectExpr("team_id AS owner", "club_id AS member")
    team_ids_expr = "explode(array(small, large)) AS team_id"
    return (
        join_common_members(opponent_pairs, memberships)
        .selectExpr(team_ids_expr)
        .distinct()
    )
