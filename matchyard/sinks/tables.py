"""Versioned Parquet tables: append-only, snapshot (full overwrite) and keyed (upsert).

Every change is written to a hidden staging folder and committed by renaming it to the table's next
version folder. A failed job therefore leaves no visible output, and if two writers start from the
same version only one succeeds. Committed files are never modified or deleted, so readers are
isolated from writers. The file system must support atomic folder renames.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchyard.operators.conform import conform_to_schema
from matchyard.operators.joins import semi_join, anti_join, split_by_keys
from matchyard.operators.versions import distinct_new_rows
from matchyard.runtime import create_local_df, spool_and_observe
from matchyard.sinks.folders import Folder

_VERSION_GLOB = "v[0-9]*"
_INDEX_FILE = "_index.json"
_LOG_PATH = "_notes/log"
_RECEIPTS = "_notes/receipts"
_GATHERED_RECEIPTS = "_notes/gathered_receipts"
_PARENT_FOLDER_SQL = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
)


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _version_name(version: int) -> str:
    return f"v{version:09d}"


def _write_and_count(df: DataFrame, folder: Folder) -> int:
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(folder.path)
    return observation.get["rows"]


def _read_parquet(
    spark: SparkSession, schema: StructType, folders: Iterable[Folder]
) -> DataFrame:
    paths = [folder.path for folder in folders]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def _register_table(
    spark: SparkSession, name: str, schema: StructType, uri: str, description: str = ""
) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {sql_string(uri)} "
        f"COMMENT {sql_string(description)}"
    )


class _VersionedTable:
    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there is none."""
        latest = self.folder.last_name(_VERSION_GLOB)
        return int(latest[1:]) if latest else 0

    def _folder_of(self, version: int) -> Folder:
        return self.folder / _version_name(version)

    def _publish(self, staging: Folder, version: int) -> None:
        staging.move_to(self._folder_of(version))


class AppendOnlyTable(_VersionedTable):
    """An append-only catalog table. An append can commit receipts atomically with its rows.

    `history` points to existing Parquet files that are read in place as the table's initial rows.
    """

    # Every 16th version compacts the receipts of the last 16, every 256th those of the last 256,
    # and so on. After a million appends, reading all receipts takes fewer than 80 folders.
    GATHER_EVERY = 16

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: StructType,
        history: Folder | None = None,
    ):
        super().__init__(folder)
        self.name = name
        self.schema = schema
        self.history = history

    @property
    def version(self) -> int:
        """The latest version. Versions are contiguous, so a binary search avoids a full listing."""

        def is_missing(version: int) -> bool:
            return not self._folder_of(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def create(self) -> None:
        """Register the table in the catalog if it does not exist, preserving existing rows."""
        self.folder.make()
        if self.history is None:
            _register_table(self.spark, self.name, self.schema, self.folder.uri)
            return
        _register_table(
            self.spark, f"{self.name}_history", self.schema, self.history.uri
        )
        _register_table(
            self.spark, f"{self.name}_appended", self.schema, self.folder.uri
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS "
            f"SELECT * FROM {self.name}_history UNION ALL SELECT * FROM {self.name}_appended"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_appended(self, after: int, end_version: int) -> DataFrame:
        """Read the rows appended from version `after` (exclusive) to `end_version` (inclusive)."""
        versions = range(after + 1, end_version + 1)
        return _read_parquet(self.spark, self.schema, map(self._folder_of, versions))

    def read_as_of(self, version: int) -> DataFrame:
        history_df = _read_parquet(
            self.spark, self.schema, [self.history] if self.history else []
        )
        return history_df.unionByName(self.read_appended(0, version))

    def read_receipts(self, schema: StructType) -> DataFrame:
        return _read_parquet(self.spark, schema, self._receipt_folders(0, self.version))

    def append(
        self, df: DataFrame, receipts: DataFrame | None = None, after: int | None = None
    ) -> int:
        """Conform `df` to the table schema, append it and return the row count.

        No data file is committed if `df` is empty. If `df` depends on a read of this table, pass
        the version read as `after`; the append then fails if another writer has committed since.
        """
        version = (self.version if after is None else after) + 1
        with self.folder.draft() as data_staging, self.folder.draft() as empty_staging:
            row_count = _write_and_count(
                conform_to_schema(df, self.schema), data_staging
            )
            staging = data_staging if row_count else empty_staging
            if receipts is not None:
                self._write_receipts(receipts, staging, version)
            if row_count or receipts is not None:
                self._publish(staging, version)
        self.spark.catalog.refreshTable(
            f"{self.name}_appended" if self.history else self.name
        )
        return row_count

    def _write_receipts(
        self, receipts: DataFrame, staging: Folder, version: int
    ) -> None:
        receipts.write.parquet((staging / _RECEIPTS).path)
        if previous := list(
            self._receipt_folders(version - self._reach(version), version - 1)
        ):
            merged_df = _read_parquet(
                self.spark, receipts.schema, [*previous, staging / _RECEIPTS]
            )
            merged_df.orderBy(receipts.columns[0]).write.parquet(
                (staging / _GATHERED_RECEIPTS).path
            )

    def _receipt_folders(self, after: int, end_version: int) -> Iterator[Folder]:
        while end_version > after:
            folder = self._folder_of(end_version)
            if (folder / _GATHERED_RECEIPTS).exists():
                yield folder / _GATHERED_RECEIPTS
                end_version -= self._reach(end_version)
                continue
            if (folder / _RECEIPTS).exists():
                yield folder / _RECEIPTS
            end_version -= 1

    def _reach(self, version: int) -> int:
        """Return how many versions' receipts are compacted at `version`, including its own."""
        quotient, remainder = divmod(version, self.GATHER_EVERY)
        return 1 if remainder else self.GATHER_EVERY * self._reach(quotient)


class SnapshotTable(_VersionedTable):
    """A catalog table that is fully overwritten by setting its location to the latest version."""

    def __init__(
        self,
        name: str,
        folder: Folder,
        description: str = "",
        column_descriptions: Mapping[str, str] | None = None,
    ):
        super().__init__(folder)
        self.name = name
        self.description = description
        self.column_descriptions = column_descriptions or {}

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the row count."""
        version = self.version + 1
        with self.folder.draft() as staging:
            row_count = _write_and_count(df, staging)
            self._publish(staging, version)
        self._point_at(version, df.schema)
        return row_count

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert `df` by `key`. The input is evaluated more than once."""
        if not self.attach():
            self.replace(df)
        elif not distinct_new_rows(df, semi_join(self.read(), df, key)).isEmpty():
            self.replace(anti_join(self.read(), df, key).unionByName(df))

    def attach(self) -> bool:
        """Register the latest version in the catalog. Return False if no version exists."""
        if schema := get_stored_schema(self.folder):
            self._point_at(self.version, schema)
        return schema is not None

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._folder_of(version).path)

    def _point_at(self, version: int, stored_schema: StructType) -> None:
        uri = self._folder_of(version).uri
        schema = StructType()
        for field in stored_schema:
            comment = self.column_descriptions.get(field.name)
            schema.add(
                field.name,
                field.dataType,
                metadata={"comment": comment} if comment else {},
            )
        if self.spark.catalog.tableExists(self.name):
            if self.read().schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {sql_string(uri)}"
                )
                return
            # The table is external, so dropping it to change the schema does not delete its files.
            self.spark.sql(f"DROP TABLE {self.name}")
        _register_table(self.spark, self.name, schema, uri, self.description)


def partition_by_id_range(
    column: str, span: int = 1_000_000, num_partitions: int = 4_096
) -> str:
    """Return a `KeyedTable` partition expression that buckets ids into ranges of size `span`.

    The source assigns increasing ids, so each batch touches few partitions. Set `span` to roughly
    the number of ids that are active at a time.
    """
    return f"coalesce(pmod(`{column}` div {span}, {num_partitions}), -1)"


def partition_by_year(column: str) -> str:
    """Return a `KeyedTable` partition expression for the year of a non-null timestamp column."""
    return f"year(`{column}`)"


class KeyedTable(_VersionedTable):
    """A table that supports upserts by key, rewriting only the affected partitions.

    `partition` is a SQL expression over the key that yields a bounded set of integers. Each
    version's index lists the folders in each partition, plus any writer metadata in `notes`.
    """

    # A partition that reaches this many folders or files is compacted on its next write.
    MAX_PIECES = 32

    def __init__(
        self, folder: Folder, schema: StructType, key: Sequence[str], partition: str
    ):
        super().__init__(folder)
        self.schema = schema
        self.key = list(key)
        self.partition = partition
        self._latest = self._index(super().version)
        if (stored := self._latest["partition"]) != partition:
            raise ValueError(
                f"{folder.path} is partitioned by {stored}, not by {partition}"
            )

    @property
    def version(self) -> int:
        """The base version for reads and writes. Writes fail if a newer version exists."""
        return self._latest["version"]

    @property
    def notes(self) -> dict[str, Any]:
        return self._latest["notes"]

    def read(
        self, partitions: Iterable[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read `partitions` (default: all) as of `version` (default: current)."""
        manifest = (self._latest if version is None else self._index(version))[
            "folders"
        ]
        folders = [
            self._folder_of(data_version) / partition
            for partition in (manifest if partitions is None else partitions)
            for data_version in manifest.get(partition, [])
        ]
        return _read_parquet(self.spark, self.schema, folders)

    def as_sql(self) -> str:
        """Return a SQL query that reads this version, suitable for a catalog view."""
        paths = [
            f"{_version_name(data_version)}/{partition}"
            for partition, versions in self._latest["folders"].items()
            for data_version in versions
        ]
        if paths:
            return f"SELECT * FROM parquet.`{self.folder.uri}/{{{','.join(paths)}}}`"
        return f"SELECT inline(CAST(array() AS array<{self.schema.simpleString()}>))"

    def read_logs(self, after: int, schema: StructType) -> DataFrame:
        """Read the change logs of all versions newer than `after`. Each must have a `log`."""
        versions = range(after + 1, self.version + 1)
        return _read_parquet(
            self.spark,
            schema,
            [self._folder_of(version) / _LOG_PATH for version in versions],
        )

    def partitions_of(self, keys_df: DataFrame) -> list[str]:
        part_values = keys_df.selectExpr(self.partition).distinct().collect()
        return [f"part={value}" for (value,) in part_values]

    def keys_of(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the materialized distinct keys of `df` and their partitions in a single pass."""
        distinct_df = df.select(*self.key).distinct()
        keys_df, part_values = spool_and_observe(
            distinct_df, F.collect_set(F.expr(self.partition))
        )
        return keys_df, [f"part={value}" for value in part_values]

    def changed_since(self, version: int) -> list[str]:
        """Return the partitions modified since `version`."""
        previous = self._index(version)["folders"]
        current = self._latest["folders"]
        return [
            name
            for name in previous | current
            if previous.get(name) != current.get(name)
        ]

    def split(
        self, partitions: Sequence[str], keys_df: DataFrame, labelled: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split the rows in `partitions` into those that match a key in `keys_df` and the rest.

        If `labelled`, add a `_partition` column. Filtering on it prunes whole files.
        """
        df = self.read(partitions)
        is_empty = self._latest["folders"].keys().isdisjoint(partitions)
        if labelled:
            df = df.withColumn(
                "_partition", F.expr("''" if is_empty else _PARENT_FOLDER_SQL)
            )
        return (df, df) if is_empty else split_by_keys(df, keys_df, self.key)

    def append(self, df: DataFrame) -> None:
        """Append `df` and compact any fragmented partitions in the same commit."""
        manifest = self._latest["folders"]
        fragmented = [
            name for name in manifest if len(manifest[name]) >= self.MAX_PIECES
        ]
        combined_df = self.read(fragmented).unionByName(
            conform_to_schema(df, self.schema)
        )
        self._write(fragmented, self._regrouped(combined_df), None)

    def upsert(
        self,
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        log: DataFrame | None = None,
        changed: str = "true",
        others: DataFrame | None = None,
    ) -> None:
        """Upsert `df` by key. The input is evaluated more than once.

        `changed` is a SQL predicate for rows that differ from the stored row; partitions with no
        such rows are skipped. If you have already called `split` on these keys with
        `labelled=True`, pass its unmatched rows as `others` to avoid repeating the lookup.
        """
        changed_partitions = self.partitions_of(df.filter(changed))
        if others is None:
            _, retained_df = self.split(changed_partitions, df)
        else:
            retained_df = others.filter(
                F.col("_partition").isin(changed_partitions)
            ).drop("_partition")
        partition_filter = F.expr(f"concat('part=', {self.partition})").isin(
            changed_partitions
        )
        self.replace(
            changed_partitions, df.filter(partition_filter), metadata, log, retained_df
        )

    def replace(
        self,
        partitions: Sequence[str],
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        log: DataFrame | None = None,
        staying: DataFrame | None = None,
    ) -> None:
        """Atomically overwrite `partitions` with `df`, whose rows must belong to them.

        `staying` holds existing rows to retain. They are already partitioned, so they are copied
        without a shuffle unless compaction is due. The change `log` is part of the same commit.
        """
        if not partitions and not metadata:
            return
        df = conform_to_schema(df, self.schema)
        if staying is None:
            partitioned_df = self._regrouped(df)
        elif len(self.read(partitions).inputFiles()) >= self.MAX_PIECES * len(
            partitions
        ):
            partitioned_df = self._regrouped(staying.unionByName(df))
        else:
            partitioned_df = self._placed(staying).unionByName(self._regrouped(df))
        self._write(partitions, partitioned_df, metadata, log)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.expr(self.partition))

    def _regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid every task writing a file to every partition."""
        return self._placed(df).hint("rebalance", "part")

    def _write(
        self,
        partitions: Sequence[str],
        partitioned_df: DataFrame,
        metadata: Mapping[str, Any] | None,
        log: DataFrame | None = None,
    ) -> None:
        version = self.version + 1
        retained = {
            name: versions
            for name, versions in self._latest["folders"].items()
            if name not in partitions
        }
        # The writer sorts by partition anyway, and also sorting by key improves compression.
        sorted_df = partitioned_df.sortWithinPartitions("part", *self.key)
        with self.folder.draft() as staging:
            sorted_df.write.parquet(
                staging.path, partitionBy="part", compression="zstd"
            )
            if log is not None:
                log.write.parquet((staging / _LOG_PATH).path, compression="zstd")
            written = {
                name: [*retained.get(name, []), version]
                for name in staging.names("part=*")
            }
            if written or partitions or metadata:
                index = self._new_index(
                    version, retained | written, {**self.notes, **(metadata or {})}
                )
                staging.write_json(_INDEX_FILE, index)
                self._publish(staging, version)
                self._latest = index

    def _index(self, version: int) -> dict[str, Any]:
        if not version:
            return self._new_index(0, {}, {})
        return self._folder_of(version).read_json(_INDEX_FILE)

    def _new_index(self, version: int, folders: dict, metadata: dict) -> dict[str, Any]:
        return {
            "version": version,
            "partition": self.partition,
            "folders": folders,
            "notes": metadata,
        }


def get_stored_schema(table: Folder) -> StructType | None:
    """Return the schema of the table's latest version, or None if no version exists."""
    latest = table.last_name(_VERSION_GLOB)
    return table.spark.read.parquet((table / latest).path).schema if latest else None


def list_superseded_folders(table: Folder, retain_last: int) -> list[Folder]:
    """List a snapshot or keyed table's folders unreferenced by its last `retain_last` versions."""
    if retain_last < 1:
        raise ValueError("the current version must be kept")
    versions = table.names(_VERSION_GLOB)
    referenced = set(versions[-retain_last:])
    for name in versions[-retain_last:]:
        if (table / name / _INDEX_FILE).exists():
            for data_versions in (
                (table / name).read_json(_INDEX_FILE)["folders"].values()
            ):
                referenced.update(map(_version_name, data_versions))
    return [table / name for name in versions if name not in referenced]
