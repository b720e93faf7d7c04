"""Tables maintained incrementally from a stream of raw match rows.

A job with two tables first writes each micro-batch to its state table, where replays are harmless,
and then syncs its output table from that state. It can safely be interrupted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.history.periods import status_changes
from matchyard.operators.joins import semi_join
from matchyard.operators.versions import current_rows, distinct_new_rows
from matchyard.plans import marts
from matchyard.plans.merge import CurrentTable, ChangeTrackedTable
from matchyard.plans.warehouse import Warehouse
from matchyard.runtime import spool
from matchyard.schemas import (
    MATCHES,
    TEAMS,
    STRING,
    TIMESTAMP_NTZ,
    TOURNAMENTS,
    LONG,
    fields,
)
from matchyard.sinks.tables import KeyedTable, partition_by_id_range
from matchyard.streaming.jobs import TableJob

MATCH_PARTITIONING = partition_by_id_range("match_id")

# Metadata key under which an output table records the state table version it reflects.
_SOURCE_VERSION_KEY = "matches_version"


class LatestMatches(TableJob):
    """Maintains the current row for each match."""

    name = "latest_matches"

    def __init__(self, warehouse: Warehouse, partition: str = MATCH_PARTITIONING):
        super().__init__(warehouse)
        self.table = CurrentTable(self.folder, MATCHES, partition=partition)

    def take_in(self, batch_df: DataFrame) -> None:
        self.table.merge(batch_df)


class TeamMatchResults(TableJob):
    """Maintains the team results mart. Only changed matches are unpivoted and joined.

    Acronym and location are looked up at write time, from `teams` if given or else the current teams.
    """

    name = "live_team_match_results"

    def __init__(
        self,
        warehouse: Warehouse,
        teams: DataFrame | None = None,
        partition: str = MATCH_PARTITIONING,
    ):
        super().__init__(warehouse)
        self.teams = teams
        self.current = ChangeTrackedTable(
            self.state / "matches", MATCHES, partition=partition, log_replaced=False
        )
        schema = self._results(self.current.read([])).schema.toNullable()
        self.table = KeyedTable(self.folder, schema, MATCHES.key, partition)

    def take_in(self, batch_df: DataFrame) -> None:
        self.current.merge(batch_df)
        synced_version = self.table.notes.get(_SOURCE_VERSION_KEY, 0)
        if affected_partitions := self.current.changed_since(synced_version):
            updates_df = self.current.news_since(synced_version)
            _, unchanged = self.table.split(affected_partitions, updates_df)
            metadata = {_SOURCE_VERSION_KEY: self.current.version}
            self.table.replace(
                affected_partitions,
                self._results(updates_df),
                metadata,
                staying=unchanged,
            )

    def _results(self, matches_df: DataFrame) -> DataFrame:
        opponents_df = marts.match_opponents(matches_df)
        teams_df = self.teams
        if teams_df is None:
            team_ids_df = opponents_df.select(*TEAMS.key).distinct()
            team_history_df = semi_join(
                self.warehouse.read(TEAMS.name), team_ids_df, TEAMS.key
            )
            teams_df = current_rows(team_history_df, TEAMS, marts.TEAM_DETAILS)
        return marts.team_match_results(opponents_df, teams_df)


class TournamentCounts(TableJob):
    """Maintains total, finished and upcoming match counts per tournament.

    Each micro-batch is applied as a delta, so unchanged matches are never recounted.
    """

    name = "live_tournament_match_counts"

    def __init__(self, warehouse: Warehouse, partition: str = MATCH_PARTITIONING):
        super().__init__(warehouse)
        columns = marts.COUNTED_MATCH_COLUMNS
        self.current = ChangeTrackedTable(
            self.state / "matches", MATCHES, columns, partition
        )
        schema = fields(tournament_id=LONG, **dict.fromkeys(marts.MATCH_COUNTS, LONG))
        self.table = KeyedTable(
            self.folder, schema, TOURNAMENTS.key, partition_by_id_range("tournament_id")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("match_id IS NOT NULL").select(
            *self.current.schema.names
        )

    def take_in(self, batch_df: DataFrame) -> None:
        self.current.merge(batch_df)
        synced_version = self.table.notes.get(_SOURCE_VERSION_KEY, 0)
        if synced_version < self.current.version:
            deltas_df = spool(
                marts.match_counts(
                    self.current.changes_since(synced_version), F.col("weight")
                )
            )
            affected_partitions = self.table.partitions_of(deltas_df)
            counts_df = marts.sum_counts(
                self.table.read(affected_partitions), deltas_df
            ).filter("total_matches > 0")
            self.table.replace(
                affected_partitions,
                counts_df,
                {_SOURCE_VERSION_KEY: self.current.version},
            )


class StatusChanges(TableJob):
    """Maintains the match status change log.

    A late row can fall anywhere in a match's history, so all observed statuses are stored and the log
    is recomputed for each match in a micro-batch. Replaying a row does not change the result.
    """

    name = "match_status_changes"

    def __init__(self, warehouse: Warehouse, partition: str = MATCH_PARTITIONING):
        super().__init__(warehouse)
        status_schema = MATCHES.schema_of(
            [*MATCHES.key, *MATCHES.version_order(["match_status"])]
        )
        self.seen = KeyedTable(
            self.state / "statuses", status_schema, MATCHES.key, partition
        )
        change_log_schema = fields(
            match_id=LONG,
            change_no=LONG,
            changed_at=TIMESTAMP_NTZ,
            old_status=STRING,
            new_status=STRING,
        )
        self.table = KeyedTable(self.folder, change_log_schema, MATCHES.key, partition)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset=["match_id", "ingested_at"]).select(
            *self.seen.schema.names
        )

    def take_in(self, batch_df: DataFrame) -> None:
        match_ids_df = _match_ids(batch_df)
        affected_partitions = self.seen.partitions_of(match_ids_df)
        self.seen.append(batch_df)
        change_log_df = status_changes(
            spool(
                semi_join(
                    self.seen.read(affected_partitions), match_ids_df, MATCHES.key
                )
            )
        )
        _, unchanged = self.table.split(affected_partitions, match_ids_df)
        self.table.replace(affected_partitions, change_log_df, staying=unchanged)


class DistinctVersions(TableJob):
    """Deduplicates match versions by content, regardless of how often or how late they are refetched.

    The output table doubles as the deduplication state. A state store would have to retain a second
    full copy indefinitely, and would shuffle all duplicates of a version to a single task.
    """

    name = "distinct_match_versions"

    def __init__(self, warehouse: Warehouse, partition: str = MATCH_PARTITIONING):
        super().__init__(warehouse)
        schema = MATCHES.schema_of(MATCHES.content)
        self.table = KeyedTable(self.folder, schema, MATCHES.key, partition)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*MATCHES.content)

    def take_in(self, batch_df: DataFrame) -> None:
        match_ids_df = _match_ids(batch_df)
        affected_partitions = self.table.partitions_of(match_ids_df)
        existing_df = semi_join(
            self.table.read(affected_partitions), match_ids_df, MATCHES.key
        )
        self.table.append(distinct_new_rows(batch_df, existing_df))


def _match_ids(batch_df: DataFrame) -> DataFrame:
    """Materialize a micro-batch's distinct match ids so Spark can decide whether to broadcast them."""
    return spool(batch_df.select(*MATCHES.key).distinct())
