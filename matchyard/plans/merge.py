"""Current-state tables maintained by upserting batches that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchyard.operators.versions import latest_per_key
from matchyard.runtime import spool
from matchyard.schemas import RawTable
from matchyard.sinks.folders import Folder
from matchyard.sinks.tables import KeyedTable, partition_by_id_range

_IS_INCOMING = "NOT _stored"


def _get_upserts(latest: DataFrame) -> DataFrame:
    """Return the incoming rows to insert or update."""
    return latest.filter(_IS_INCOMING).drop("_stored")


class CurrentTable(KeyedTable):
    """A table holding the latest version of each record in a raw table.

    Late or replayed batches never overwrite newer data. If `columns` is given, only the columns
    needed to determine their latest values are stored.
    """

    def __init__(
        self,
        folder: Folder,
        table: RawTable,
        columns: Sequence[str] | None = None,
        partition: str | None = None,
    ):
        self.order = table.version_order(columns)
        schema = table.schema_of([*table.key, *self.order])
        super().__init__(
            folder, schema, table.key, partition or partition_by_id_range(table.key[0])
        )

    def merge(self, incoming: DataFrame) -> None:
        """Merge `incoming` atomically, rewriting only partitions with new or updated rows."""
        incoming = incoming.select(*self.schema.names)
        if self.version:
            keys, partitions = self.keys_of(incoming)
            matched, unmatched = self.split(partitions, keys, labelled=True)
            self._apply(self._winners(matched.drop("_partition"), incoming), unmatched)
        else:
            self.append(latest_per_key(incoming, self.key, self.order))

    def _winners(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return each incoming key's latest row with a `_stored` flag. Ties keep the stored row."""
        candidates = existing.selectExpr("*", "true AS _stored").unionByName(
            incoming.selectExpr("*", "false AS _stored")
        )
        return latest_per_key(candidates, self.key, [*self.order, "_stored"])

    def _apply(self, latest: DataFrame, unmatched: DataFrame) -> None:
        self.upsert(spool(latest), changed=_IS_INCOMING, others=unmatched)


class ChangeTrackedTable(CurrentTable):
    """A `CurrentTable` that writes a change log on each merge for downstream consumers.

    Finding the replaced rows costs two extra scans of the affected partitions. Disable
    `log_replaced` if consumers only need `news_since`; no changes with weight -1 are then logged.
    """

    def __init__(
        self,
        folder: Folder,
        table: RawTable,
        columns: Sequence[str] | None = None,
        partition: str | None = None,
        log_replaced: bool = True,
    ):
        super().__init__(folder, table, columns, partition)
        self.log_replaced = log_replaced

    def changes_since(self, version: int) -> DataFrame:
        """Return changes since `version`: `weight` is 1 for upserted rows, -1 for replaced rows."""
        snapshot = self.read(None if not version else []).selectExpr("*", "1 AS weight")
        return self.read_logs(version, snapshot.schema) if version else snapshot

    def news_since(self, version: int) -> DataFrame:
        """Return the current rows that were inserted or updated since `version`."""
        upserts = self.changes_since(version).filter("weight = 1").drop("weight")
        spans_multiple_merges = 0 < version < self.version - 1
        return (
            latest_per_key(upserts, self.key, self.order)
            if spans_multiple_merges
            else upserts
        )

    def _apply(self, latest: DataFrame, unmatched: DataFrame) -> None:
        if not self.log_replaced:
            latest = spool(latest)
            log = _get_upserts(latest).selectExpr("*", "1 AS weight")
            self.upsert(latest, log=log, changed=_IS_INCOMING, others=unmatched)
            return
        upserts = spool(_get_upserts(latest))
        affected_partitions = self.partitions_of(upserts)
        replaced, unchanged = self.split(affected_partitions, upserts)
        log = upserts.selectExpr("*", "1 AS weight").union(
            replaced.selectExpr("*", "-1 AS weight")
        )
        self.replace(affected_partitions, upserts, log=log, staying=unchanged)
