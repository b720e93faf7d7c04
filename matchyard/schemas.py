"""Explicit schemas for all warehouse inputs. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def fields(**types: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class RawTable:
    """An append-only history table in which every fetch of a record adds a row."""

    name: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def content(self) -> list[str]:
        """The source columns, i.e. all columns except the ingestion timestamp."""
        return [column for column in self.columns if column != "ingested_at"]

    @property
    def second_id(self) -> str:
        """SQL expression for the second key column (NULL if none), used in cross-table reports."""
        return self.key[1] if len(self.key) > 1 else "CAST(NULL AS bigint)"

    def schema_of(self, columns: Collection[str]) -> StructType:
        """Return the schema restricted to `columns`, in table order."""
        return StructType([field for field in self.schema if field.name in columns])

    def version_order(
        self, selected_columns: Collection[str] | None = None
    ) -> list[str]:
        """Return the sort columns that rank a record's versions, most significant first.

        Versions are ordered by `ingested_at`, then `modified_at`, with content columns as
        tie-breakers so the result is independent of physical row order. Content columns after the
        last of `selected_columns` cannot affect the selected values and are pruned from the read.
        """
        timestamp_columns = ["ingested_at", "modified_at"]
        tie_breakers = [
            column
            for column in self.columns
            if column not in (*self.key, *timestamp_columns)
        ]
        while (
            selected_columns is not None
            and tie_breakers
            and tie_breakers[-1] not in selected_columns
        ):
            tie_breakers.pop()
        return timestamp_columns + tie_breakers


# Existing tables and their readers depend on the names, types and order of these raw columns.
LEAGUES = RawTable(
    "raw_leagues",
    ("league_id",),
    fields(
        league_id=LONG,
        league_name=STRING,
        league_slug=STRING,
        league_url=STRING,
        modified_at=TIMESTAMP_NTZ,
        ingested_at=TIMESTAMP_NTZ,
    ),
)

TOURNAMENTS = RawTable(
    "raw_tournaments",
    ("tournament_id",),
    fields(
        tournament_id=LONG,
        tournament_name=STRING,
        tournament_slug=STRING,
        tournament_status=STRING,
        begin_at=TIMESTAMP_NTZ,
        end_at=TIMESTAMP_NTZ,
        league_id=LONG,
        league_name=STRING,
        videogame_name=STRING,
        modified_at=TIMESTAMP_NTZ,
        ingested_at=TIMESTAMP_NTZ,
    ),
)

TEAMS = RawTable(
    "raw_teams",
    ("team_id",),
    fields(
        team_id=LONG,
        team_name=STRING,
        team_acronym=STRING,
        team_slug=STRING,
        team_location=STRING,
        modified_at=TIMESTAMP_NTZ,
        ingested_at=TIMESTAMP_NTZ,
    ),
)

MATCHES = RawTable(
    "raw_matches",
    ("match_id",),
    fields(
        match_id=LONG,
        match_name=STRING,
        match_status=STRING,
        scheduled_at=TIMESTAMP_NTZ,
        begin_at=TIMESTAMP_NTZ,
        end_at=TIMESTAMP_NTZ,
        tournament_id=LONG,
        tournament_name=STRING,
        league_id=LONG,
        league_name=STRING,
        videogame_name=STRING,
        number_of_games=LONG,
        winner_id=LONG,
        winner_type=STRING,
        opponent_1_id=LONG,
        opponent_1_name=STRING,
        opponent_2_id=LONG,
        opponent_2_name=STRING,
        modified_at=TIMESTAMP_NTZ,
        ingested_at=TIMESTAMP_NTZ,
    ),
)

ROSTERS = RawTable(
    "raw_tournament_rosters",
    ("tournament_id", "team_id"),
    fields(
        tournament_id=LONG,
        tournament_name=STRING,
        team_id=LONG,
        team_name=STRING,
        player_id=LONG,
        player_name=STRING,
        player_role=STRING,
        modified_at=TIMESTAMP_NTZ,
        ingested_at=TIMESTAMP_NTZ,
    ),
)

RAW_TABLES = {
    table.name: table for table in (LEAGUES, TOURNAMENTS, TEAMS, MATCHES, ROSTERS)
}

# Match statuses counted by the models. Values must match the source exactly.
FINISHED = "finished"
UPCOMING = "not_started"
CANCELED = "canceled"

RESPONSES_SCHEMA = fields(
    response_id=LONG,
    entity=STRING,
    page=IntegerType(),
    per_page=IntegerType(),
    fetched_at=TIMESTAMP_NTZ,
    http_status=IntegerType(),
    body=STRING,
)

FLAT_TEAM_BATCHES_SCHEMA = fields(
    batch_id=LONG,
    team_name=STRING,
    team_slug=STRING,
    ingested_at=STRING,
    team_id=STRING,
    source_note=STRING,
    modified_at=STRING,
    team_acronym=STRING,
)

ROSTER_PLAYERS_SCHEMA = fields(
    tournament_id=LONG,
    team_id=LONG,
    player_id=LONG,
    player_name=STRING,
    player_role=STRING,
    ingested_at=TIMESTAMP_NTZ,
)

EVENTS_SCHEMA = fields(
    event_id=LONG,
    ts=TIMESTAMP_NTZ,
    user_id=LONG,
    event_type=STRING,
    value=DoubleType(),
    props=STRING,
)

INPUT_SCHEMAS = {
    **{name: table.schema for name, table in RAW_TABLES.items()},
    "api_responses": RESPONSES_SCHEMA,
    "flat_team_batches": FLAT_TEAM_BATCHES_SCHEMA,
    "roster_players": ROSTER_PLAYERS_SCHEMA,
    "events": EVENTS_SCHEMA,
}
