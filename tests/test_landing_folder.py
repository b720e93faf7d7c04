"""Tests for multi-file landing folders. Names and bodies are synthetic, some deliberately invalid."""

from matchyard.plans.landed_files import (
    build_file_report,
    load_files,
    read_landing_folder,
)
from matchyard.sources.landing import read_empty_responses, read_landed_responses
from tests.support.compare import assert_rows_equal


def write_landing_files(folder, files):
    for path, body in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(body)
    return str(folder)


def test_small_files_are_packed_into_few_partitions(spark, tmp_path):
    files_df = read_landing_folder(
        spark,
        write_landing_files(tmp_path, {f"teams-{n}.json": b"[]" for n in range(1000)}),
    )
    assert files_df.filter("body = '[]'").count() == 1000
    assert files_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_incremental_load_does_not_open_already_loaded_files(
    spark, warehouse, tmp_path
):
    loaded_files = dict.fromkeys(["teams-1.json", "leagues-2.json"], b"[{}]")
    load_files(
        warehouse,
        read_landing_folder(spark, write_landing_files(tmp_path, loaded_files)),
    )
    files_df = read_landing_folder(
        spark, write_landing_files(tmp_path, {"teams-3.json": b"[]"})
    )
    for name in loaded_files:
        (tmp_path / name).unlink()
    load_files(warehouse, files_df)
    assert_rows_equal(
        build_file_report(warehouse).select("response_id", "outcome"),
        [(1, "loaded"), (2, "loaded"), (3, "empty")],
    )


def test_read_landing_folder_matches_spark_file_source(spark, tmp_path):
    folders = [
        "a b/c",
        "100%20",
        "é\u00a0\u2000",
        '#?[]^`{|}<>"',
        "+&@$,;!~'()*",
        "_day=1",
    ]
    hidden_paths = [
        "_draft/teams-1.json",
        ".teams-2.json",
        "_SUCCESS",
        "teams-3.json._COPYING_",
    ]
    files = {f"{folder}/teams-{n}.json": b"[\r\n]" for n, folder in enumerate(folders)}
    files |= {
        "teams-8.json": b"",
        "teams-9.json": b"\xef\xbb\xbf\xff\x00",
        "plain.gz": b"[]",
    }
    landing_dir = write_landing_files(
        tmp_path / "landing zone", files | dict.fromkeys(hidden_paths, b"[]")
    )

    def normalize(df):
        fetched_at_expr = "IF(body = '', NULL, fetched_at) AS fetched_at"
        return df.selectExpr(
            "* EXCEPT (body, fetched_at)", fetched_at_expr, "hex(body) AS body"
        )

    expected_df = read_landed_responses(spark.read, landing_dir).unionByName(
        read_empty_responses(spark, landing_dir)
    )
    assert expected_df.count() == len(files)
    assert_rows_equal(
        normalize(read_landing_folder(spark, landing_dir)), normalize(expected_df)
    )


def test_reads_from_hadoop_only_filesystem(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, {"in/teams-1.json": b"[]", "in/teams-2.json": b""}
    )
    mount_key = "fs.viewfs.mounttable.landing.link./files"
    spark._jsc.hadoopConfiguration().set(mount_key, f"file://{landing_dir}")
    files_df = read_landing_folder(spark, "viewfs://landing/files/in")
    assert_rows_equal(
        files_df.select("path", "body"), [("teams-1.json", "[]"), ("teams-2.json", "")]
    )
