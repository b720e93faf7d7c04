"""Incremental refresh of the tournament activity mart."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import semi_join, lookup_join
from matchyard.plans import marts
from matchyard.plans.merge import ChangeTrackedTable
from matchyard.plans.models import MODELS
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import scratch_scope, run_concurrently, spool
from matchyard.schemas import MATCHES, ROSTERS, TOURNAMENTS, LONG, RawTable, fields
from matchyard.sinks.tables import KeyedTable, partition_by_id_range

MART = "mart_tournament_activity"
SOURCES = (TOURNAMENTS, MATCHES, ROSTERS)

_KEY = TOURNAMENTS.key
_REQUIRED_COLUMNS = (marts.TOURNAMENT_COLUMNS, marts.COUNTED_MATCH_COLUMNS, ())
_COUNTS_SCHEMA = fields(
    tournament_id=LONG, **dict.fromkeys(marts.ACTIVITY_COUNTS, LONG)
)


class ActivityMart:
    """Incrementally refreshes the published mart from unprocessed loads.

    State tables hold each tournament's latest record, each match's status and tournament, the
    tournament-team pairs, and counts for all tournaments, including those missing from the
    dimension. Each raw row is read only once.

    The counts are committed last, along with the source versions they reflect. All earlier steps
    are idempotent, so a refresh can be interrupted at any point, and a full build can run between
    refreshes.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.stored = MODELS[MART].table(warehouse)
        state_dir = warehouse.stream_folder(MART)
        self.counts = KeyedTable(
            state_dir / "counts", _COUNTS_SCHEMA, _KEY, partition_by_id_range(*_KEY)
        )
        self.current = {
            table.name: ChangeTrackedTable(state_dir / table.name, table, columns)
            for table, columns in zip(SOURCES, _REQUIRED_COLUMNS)
        }

    def read(self) -> DataFrame:
        """Return a snapshot of the current mart that is unaffected by later refreshes."""
        return self.stored.read_version(self.stored.version)

    def refresh(self) -> None:
        """Process loads committed since the last refresh, or all loads on the first call."""
        raw_versions = {
            table.name: self.warehouse.raw(table.name).version for table in SOURCES
        }
        if raw_versions == self.counts.notes.get("loads"):
            return
        with scratch_scope(self.warehouse.spark):
            merge_jobs = {
                table.name: partial(self._take_in, table, raw_versions)
                for table in SOURCES
            }
            run_concurrently(self.warehouse.spark, merge_jobs)
            deltas_df = spool(self._moves())
            affected_partitions = self.counts.partitions_of(deltas_df)
            previous_counts_df = semi_join(
                self.counts.read(affected_partitions), deltas_df, _KEY
            )
            counts_df = spool(marts.sum_counts(previous_counts_df, deltas_df))

            tournaments_df = self.current[TOURNAMENTS.name].read(affected_partitions)
            updates_df = lookup_join(
                tournaments_df, counts_df, _KEY, "inner", nulls_match=True
            )
            self.stored.upsert(
                updates_df.select(*marts.TOURNAMENT_COLUMNS, *marts.ACTIVITY_COUNTS),
                _KEY,
            )
            state_versions = {
                name: table.version for name, table in self.current.items()
            }
            self.counts.upsert(
                counts_df, {"loads": raw_versions, "follows": state_versions}
            )

    def _take_in(self, table: RawTable, raw_versions: Mapping[str, int]) -> None:
        raw = self.warehouse.raw(table.name)
        end_version = raw_versions[table.name]
        checkpoint = self.counts.notes.get("loads")
        new_df = (
            raw.read_appended(checkpoint[table.name], end_version)
            if checkpoint
            else raw.read_as_of(end_version)
        )
        self.current[table.name].merge(new_df)

    def _moves(self) -> DataFrame:
        """Return count deltas for every tournament affected since the last refresh."""
        state_versions = self.counts.notes.get("follows", {})
        tournament_changes_df, match_changes_df, roster_changes_df = (
            table.changes_since(state_versions.get(name, 0))
            for name, table in self.current.items()
        )
        valid_roster_changes_df = roster_changes_df.dropna(subset=list(ROSTERS.key))
        return marts.sum_counts(
            tournament_changes_df.select(*_KEY),
            valid_roster_changes_df.selectExpr(*_KEY, "weight AS team_count"),
            marts.match_counts(match_changes_df, F.col("weight")),
        )
