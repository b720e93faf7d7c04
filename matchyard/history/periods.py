"""SCD Type 2 team history, match status changes and point-in-time team lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from matchyard.analytics.results import sides
from matchyard.operators.timeline import Timeline, as_of_join
from matchyard.operators.versions import last_row_per_stamp
from matchyard.runtime import spool
from matchyard.schemas import MATCHES, TEAMS, RawTable

TEAM_ATTRIBUTES = ("team_name", "team_acronym", "team_slug", "team_location")


def _detect_changes(
    history: DataFrame,
    table: RawTable,
    tracked_columns: Sequence[str],
    sequence_column: str,
) -> Timeline:
    """Return each record's first load and every later load in which `tracked_columns` changed."""
    deduplicate_per_load = partial(
        last_row_per_stamp, table=table, columns=tracked_columns
    )
    return Timeline.of(
        history, table.key, ["ingested_at"], deduplicate_per_load
    ).run_starts(sequence_column, tracked_columns)


def build_team_scd2(teams: DataFrame) -> DataFrame:
    """Build the SCD Type 2 team dimension, with no gaps or overlaps between validity periods."""
    versions = _detect_changes(teams, TEAMS, TEAM_ATTRIBUTES, "version_no")
    return (
        versions.lag("valid_to", "ingested_at", -1)
        .rows()
        .selectExpr(
            "team_id",
            "version_no",
            *TEAM_ATTRIBUTES,
            "ingested_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def status_changes(matches: DataFrame) -> DataFrame:
    """Return a change log with each match's initial status and every later transition."""
    return (
        _detect_changes(matches, MATCHES, ["match_status"], "change_no")
        .rows()
        .selectExpr(
            "match_id",
            "change_no",
            "ingested_at AS changed_at",
            "previous.match_status AS old_status",
            "match_status AS new_status",
        )
    )


def join_teams_as_of_match(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Join each participant in the current `matches` to raw `teams` as of the scheduled start."""
    participants = spool(sides(matches, "match_id", "scheduled_at").drop("opponent_id"))
    team_columns = ["team_name", "team_acronym", "team_location"]
    joined = as_of_join(
        participants,
        teams,
        TEAMS.key,
        at="scheduled_at",
        order=TEAMS.version_order(team_columns),
        columns=[*team_columns, "ingested_at"],
    )
    return joined.selectExpr(
        "match_id",
        "slot",
        "team_id",
        "scheduled_at",
        *team_columns,
        "ingested_at AS known_at",
    )
