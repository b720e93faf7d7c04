"""Test that table writes are atomic."""

from pathlib import Path

import pytest

from matchyard.operators import joins
from matchyard.schemas import STRING, LONG, fields
from matchyard.sinks.tables import KeyedTable, partition_by_id_range
from tests.support.compare import assert_rows_equal

SCHEMA = fields(id=LONG, name=STRING)


def make_range_df(spark, start, end, name="a"):
    return spark.range(start, end).selectExpr("id", f"'{name}' AS name")


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "id", "IF(id < 7, 'a', raise_error('lost the source')) AS name"
    )


def list_parquet_files(table):
    return sorted(Path(table.folder.path).rglob("*.parquet"))


def keyed(warehouse, span=10):
    return KeyedTable(
        warehouse.folder("keyed"), SCHEMA, ["id"], partition_by_id_range("id", span)
    )


def test_append_conforms_to_schema_and_preserves_existing_files(spark, warehouse):
    table = warehouse.audit("log", SCHEMA)
    assert table.append(make_range_df(spark, 0, 2)) == 2
    existing_files = list_parquet_files(table)
    assert table.append(spark.sql("SELECT 'dropped' AS note, '1' AS id")) == 1
    assert_rows_equal(table.read(), [(0, "a"), (1, "a"), (1, None)])
    assert set(existing_files) < set(list_parquet_files(table))


def test_empty_or_failed_append_leaves_no_files_or_versions(spark, warehouse):
    table = warehouse.audit("log", SCHEMA)
    assert table.append(make_range_df(spark, 0, 0)) == 0
    with pytest.raises(Exception, match="lost the source"):
        table.append(make_failing_df(spark))
    with pytest.raises(Exception, match="id is not a bigint: n/a"):
        table.append(spark.sql("SELECT 'n/a' AS id"))
    with pytest.raises(Exception, match="lost the source"):
        table.append(make_range_df(spark, 0, 2), receipts=make_failing_df(spark))
    assert (table.version, list_parquet_files(table), table.read().count()) == (
        0,
        [],
        0,
    )


def test_second_append_from_same_base_version_fails(spark, warehouse):
    table = warehouse.audit("log", SCHEMA)
    table.append(make_range_df(spark, 0, 1), after=0)
    with pytest.raises(FileExistsError):
        table.append(make_range_df(spark, 1, 2), after=0)
    assert_rows_equal(table.read(), [(0, "a")])


def test_snapshot_is_replaced_atomically_and_survives_failed_rebuild(spark, warehouse):
    table = warehouse.snapshot("report")
    table.replace(make_range_df(spark, 0, 3))
    table.replace(table.read().filter("id = 2"))
    with pytest.raises(Exception, match="lost the source"):
        table.replace(make_failing_df(spark))
    assert_rows_equal(table.read(), [(2, "a")])
    table.replace(spark.range(1))
    assert_rows_equal(table.read(), [(0,)])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = keyed(warehouse)
    table.append(make_range_df(spark, 8, 12).union(spark.sql("SELECT NULL, 'a'")))
    original_df = table.read()
    table.upsert(make_range_df(spark, 11, 13, "b").union(spark.sql("SELECT NULL, 'b'")))
    assert sorted(table.changed_since(1)) == ["part=-1", "part=1"]
    expected = [(8, "a"), (9, "a"), (10, "a"), (11, "b"), (12, "b"), (None, "b")]
    assert_rows_equal(keyed(warehouse).read(), expected)
    assert_rows_equal(original_df, table.read(version=1))
    assert original_df.count() == 5


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_split_by_keys_matches_semi_and_anti_joins(
    spark, tmp_path, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "*", "nullif(id % 997, 5) AS key", "id % 3 AS p"
    )
    df.write.option("parquet.block.size", 20_000).parquet(
        f"{tmp_path}/rows", partitionBy="p"
    )
    scan_df = spark.read.parquet(f"{tmp_path}/rows")
    keys_df = spark.range(0, 2000, 5).selectExpr("nullif(id, 5) AS key")
    matched_df, unmatched_df = joins.split_by_keys(scan_df, keys_df, ["key"])
    assert_rows_equal(matched_df, joins.semi_join(scan_df, keys_df, ["key"]))
    assert_rows_equal(unmatched_df, joins.anti_join(scan_df, keys_df, ["key"]))


@pytest.mark.parametrize("write", [KeyedTable.append, KeyedTable.upsert])
def test_repeated_writes_trigger_partition_compaction(spark, warehouse, write):
    table = keyed(warehouse)
    table.MAX_PIECES = 2
    for start in range(3):
        write(table, make_range_df(spark, start, start + 1))
    assert_rows_equal(table.read(), make_range_df(spark, 0, 3))
    assert len(table.read().inputFiles()) == 1


def test_only_unreferenced_versions_are_superseded(spark, warehouse):
    table = keyed(warehouse)
    for start in (0, 10, 10):
        table.upsert(make_range_df(spark, start, start + 1))
        warehouse.publish("report", spark.range(1))
        warehouse.audit("log", SCHEMA).append(spark.range(1))

    def list_superseded(keep):
        return [
            folder.path.split("/analytics/")[-1]
            for folder in warehouse.superseded(keep)
        ]

    assert list_superseded(1) == [
        "keyed/v000000002",
        "report/v000000001",
        "report/v000000002",
    ]
    assert list_superseded(2) == ["report/v000000001"]


def test_keyed_table_rejects_stale_writer_and_partitioning_mismatch(spark, warehouse):
    first_writer = keyed(warehouse)
    stale_writer = keyed(warehouse)
    first_writer.upsert(make_range_df(spark, 0, 1), {"by": "first"})
    with pytest.raises(FileExistsError):
        stale_writer.upsert(make_range_df(spark, 0, 1, "b"), {"by": "second"})
    assert keyed(warehouse).notes == {"by": "first"}
    with pytest.raises(ValueError, match="is partitioned by"):
        keyed(warehouse, span=5)
