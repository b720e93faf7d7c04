"""Definitions of the thirteen models: dependencies, materializations and data tests."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import ClassVar

from pyspark.sql import DataFrame

from matchyard.operators.versions import latest_per_key_sql
from matchyard.plans import marts
from matchyard.plans.descriptions import COLUMN_DESCRIPTIONS
from matchyard.plans.warehouse import Warehouse
from matchyard.schemas import (
    LEAGUES,
    MATCHES,
    RAW_TABLES,
    ROSTERS,
    TEAMS,
    TOURNAMENTS,
    RawTable,
)
from matchyard.sinks.tables import SnapshotTable, sql_string


@dataclass(frozen=True, kw_only=True)
class Model:
    """Base class for warehouse models.

    `reads` lists the upstream raw tables and models. `row` describes what one row represents, and
    `grain` lists the columns that identify it. `unique` and `not_null` declare the columns checked
    by the corresponding data tests.
    """

    materialization: ClassVar[str]

    name: str
    reads: tuple[str, ...]
    row: str
    grain: tuple[str, ...]
    unique: str | None = None
    not_null: tuple[str, ...] = ()

    @property
    def description(self) -> str:
        return (
            f"One row stands for {self.row}, identified by {' and '.join(self.grain)}."
        )

    def build(self, warehouse: Warehouse) -> int | None:
        """Materialize the model from its existing inputs and return the row count, if known."""
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class View(Model):
    """A catalog view that reflects upstream changes without a rebuild."""

    materialization: ClassVar[str] = "view"

    query: Callable[..., str]
    columns: Sequence[str]

    def build(self, warehouse: Warehouse) -> None:
        for name in RAW_TABLES.keys() & self.reads:
            warehouse.raw(name)
        query_sql = self.query(*map(warehouse.qualified, self.reads))
        columns = ", ".join(
            f"{name} COMMENT {sql_string(COLUMN_DESCRIPTIONS[name])}"
            for name in self.columns
        )
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.qualified(self.name)} ({columns}) "
            f"COMMENT {sql_string(self.description)} AS {query_sql}"
        )


@dataclass(frozen=True, kw_only=True)
class Table(Model):
    """A table that is fully refreshed on each build.

    If `copy_of` names a view, the table stores that view's rows one-to-one, includes all of its
    tested columns and has the same `unique` column.
    """

    materialization: ClassVar[str] = "table"

    transform: Callable[..., DataFrame]
    copy_of: str | None = None

    def build(self, warehouse: Warehouse) -> int:
        df = self.transform(*map(warehouse.read, self.reads))
        return self.table(warehouse).replace(df)

    def table(self, warehouse: Warehouse) -> SnapshotTable:
        name = warehouse.qualified(self.name)
        folder = warehouse.folder(self.name)
        return SnapshotTable(name, folder, self.description, COLUMN_DESCRIPTIONS)


_ROW_DESCRIPTIONS = {
    LEAGUES.name: "a league",
    TOURNAMENTS.name: "a tournament",
    TEAMS.name: "a team",
    MATCHES.name: "a match",
    ROSTERS.name: "a team that was ever listed for a tournament",
}


def staging_name(table: RawTable) -> str:
    return table.name.replace("raw_", "stg_", 1)


def _key_tests(table: RawTable, *extra_not_null: str) -> dict:
    unique = table.key[0] if len(table.key) == 1 else None
    return {
        "grain": table.key,
        "unique": unique,
        "not_null": (*table.key, *extra_not_null),
    }


def _staging_view(table: RawTable, *extra_not_null: str) -> View:
    """Define a staging view that selects the latest version of each record."""
    return View(
        name=staging_name(table),
        reads=(table.name,),
        row=f"the latest fetch of {_ROW_DESCRIPTIONS[table.name]}",
        columns=table.columns,
        query=lambda raw: latest_per_key_sql(raw, table.key, table.version_order()),
        **_key_tests(table, *extra_not_null),
    )


def _published_table(name: str, table: RawTable) -> Table:
    """Define a dimension or fact table: the staging rows without the ingestion timestamp."""
    return Table(
        name=name,
        reads=(staging_name(table),),
        row=f"{_ROW_DESCRIPTIONS[table.name]}, as known at the last build",
        transform=lambda staged: staged.select(*table.content),
        copy_of=staging_name(table),
        **_key_tests(table),
    )


_STAGING = (
    _staging_view(LEAGUES, "league_name"),
    _staging_view(TOURNAMENTS, "tournament_name"),
    _staging_view(TEAMS, "team_name"),
    _staging_view(MATCHES),
    _staging_view(ROSTERS),
)

_CORE = (
    *_STAGING,
    _published_table("dim_leagues", LEAGUES),
    _published_table("dim_tournaments", TOURNAMENTS),
    _published_table("dim_teams", TEAMS),
    _published_table("fact_matches", MATCHES),
    _published_table("fact_tournament_team_participation", ROSTERS),
)

_DERIVED = (
    View(
        name="int_match_opponents",
        reads=("fact_matches",),
        row="a filled opponent slot of a match",
        columns=(*marts.MATCH_CONTEXT, "team_id", "team_name", "is_winner"),
        grain=("match_id", "team_id"),
        query=marts.match_opponents_sql,
    ),
    Table(
        name="mart_team_match_results",
        reads=("int_match_opponents", "dim_teams"),
        row="a team's outcome in a match",
        grain=("match_id", "team_id"),
        transform=marts.team_match_results,
    ),
    Table(
        name="mart_tournament_activity",
        reads=("dim_tournaments", "fact_matches", "fact_tournament_team_participation"),
        row="a tournament with its numbers of teams and matches",
        grain=("tournament_id",),
        transform=marts.tournament_activity,
    ),
)

MODELS: dict[str, Model] = {model.name: model for model in (*_CORE, *_DERIVED)}

STAGING_MODELS = tuple(model.name for model in _STAGING)
DERIVED_MODELS = tuple(model.name for model in _DERIVED)

# Staging, dimensions and facts.
CORE_MODELS = tuple(model.name for model in _CORE)


@cache
def depth(name: str) -> int:
    """Return the DAG depth: 0 for a raw table, or one more than a model's deepest dependency."""
    return 1 + max(map(depth, MODELS[name].reads)) if name in MODELS else 0


def select_models(names: Iterable[str] | None = None) -> list[Model]:
    """Return the named models (default: all) and their dependencies in topological order."""
    selected = set(MODELS if names is None else names)
    if unknown := selected - MODELS.keys():
        raise ValueError(f"unknown models: {', '.join(sorted(unknown))}")
    sorted_models = sorted(MODELS.values(), key=lambda model: depth(model.name))
    for model in reversed(sorted_models):
        if model.name in selected:
            selected.update(model.reads)
    return [model for model in sorted_models if model.name in selected]
