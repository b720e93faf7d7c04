"""Multi-run tests for loads, model builds, data tests, the daily run and incremental refreshes."""

import json
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from matchyard import cli
from matchyard.operators.versions import current_rows
from matchyard.plans import loading
from matchyard.plans.build import (
    register_stored_tables,
    build_models,
    build_data_dictionary,
    record_build_report,
)
from matchyard.plans.daily import RUNS_SCHEMA, run_daily
from matchyard.plans.landed_files import (
    build_file_report,
    load_files,
    read_landing_folder,
)
from matchyard.plans.merge import CurrentTable
from matchyard.plans.models import CORE_MODELS, MODELS, select_models
from matchyard.plans.plain_sql import WAREHOUSE_REBUILD
from matchyard.plans.players import UNLISTED_PLAYERS_TABLE, backfill_players
from matchyard.plans.queries import load_rejections, warehouse_catalog
from matchyard.plans.refresh import MART, ActivityMart
from matchyard.plans.warehouse import Warehouse
from matchyard.quality import data_tests
from matchyard.quality.data_tests import run_data_tests
from matchyard.schemas import LEAGUES, MATCHES, ROSTERS, TEAMS, TOURNAMENTS
from matchyard.sinks.tables import AppendOnlyTable, partition_by_id_range
from matchyard.sources.plain_sql import LOAD_OUTCOMES
from matchyard.sources.tables import read_table
from matchyard.streaming.ingest import FolderLoadJob
from tests.support.compare import assert_rows_equal, count_scanned_rows, run_sql
from tests.support.folders import generate_fuzz_history, write_data_folder
from tests.support.rows import day, make_df, played, make_response, responses


def test_response_load_is_idempotent_regardless_of_order(spark, warehouse):
    def load(*ids):
        responses_df = responses(
            spark, *(make_response(n, "teams", [{"id": 1}]) for n in ids)
        )
        return loading.load_responses(warehouse, TEAMS.name, responses_df)

    assert [load(*ids).rows for ids in [(2, 4), (2, 4), (1, 2, 3), (4, 5), ()]] == [
        2,
        0,
        2,
        1,
        0,
    ]
    assert warehouse.read(TEAMS.name).count() == 5
    assert load(6).appended().count() == 1


def test_rejected_responses_are_recorded_once_with_reason_and_body(spark, warehouse):
    responses_df = responses(
        spark,
        make_response(1, "teams", '[{"id": 1}, {"id": "x"}]'),
        make_response(2, "teams", "[]", status=503),
        make_response(3, "referees", "[]"),
    )
    assert (
        loading.load_all(warehouse, responses_df, [TEAMS.name])[TEAMS.name].rejected
        == 2
    )
    assert (
        loading.load_all(warehouse, responses_df, [TEAMS.name])[TEAMS.name].rejected
        == 0
    )
    assert warehouse.read(TEAMS.name).inputFiles() == []
    assert_rows_equal(
        loading.get_rejected_responses(warehouse),
        [
            (
                1,
                "raw_teams",
                "record 1: id is not a bigint",
                '[{"id": 1}, {"id": "x"}]',
            ),
            (2, "raw_teams", "http_error", "[]"),
            (3, None, "unsupported_entity", "[]"),
        ],
    )


def test_out_of_order_response_loads_once_after_receipt_compaction(
    spark, warehouse, monkeypatch
):
    def load(*ids):
        responses_df = responses(
            spark, *(make_response(n, "teams", [{"id": n}]) for n in ids)
        )
        return loading.load_responses(warehouse, TEAMS.name, responses_df).rows

    monkeypatch.setattr(AppendOnlyTable, "GATHER_EVERY", 2)
    assert [load(n) for n in range(10, 15)] == [1] * 5
    assert [load(1, 10, 14), load(1)] == [1, 0]
    receipts_df = warehouse.raw(TEAMS.name).read_receipts(loading.RECEIPTS_SCHEMA)
    assert_rows_equal(
        receipts_df.select("response_id"), [(n,) for n in (1, *range(10, 15))]
    )
    assert len({Path(file).parent for file in receipts_df.inputFiles()}) == 2


def test_unknown_table_raises_before_loading(spark, warehouse):
    responses_df = responses(spark, make_response(1, "teams", [{"id": 1}]))
    with pytest.raises(ValueError, match="raw_referees"):
        loading.load_all(warehouse, responses_df, [TEAMS.name, "raw_referees"])
    assert warehouse.raw(TEAMS.name).version == 0


@pytest.mark.parametrize("as_stream", [False, True])
def test_each_landed_file_is_loaded_or_rejected_once(
    spark, warehouse, tmp_path, as_stream
):
    landing_dir = tmp_path / "landing zone"

    def write_and_load(files):
        for path, body in files.items():
            (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / path).write_text(body)
        if as_stream:
            FolderLoadJob(warehouse, str(landing_dir)).catch_up()
        else:
            load_files(warehouse, read_landing_folder(spark, str(landing_dir)))

    invalid_month_name = "teams-6-200-20251301T000000Z.json"
    invalid_names = [
        "teams_2.json",
        "teams-3.JSON",
        "teams-5a.json",
        invalid_month_name,
    ]
    write_and_load(
        {
            "d2/teams-1.json": "[{}]",
            "teams-4.json": "",
            **dict.fromkeys(invalid_names, "[]"),
        }
    )
    write_and_load(
        {"d1/teams-1.json": "[{}, {}]", "teams-7.json": '[{"id": "x"}]', "blank": ""}
    )
    write_and_load({})
    assert_rows_equal(
        build_file_report(warehouse).select("path", "outcome", "reason", "rows_loaded"),
        [
            ("d2/teams-1.json", "loaded", None, 1),
            ("d1/teams-1.json", "rejected", "reused_id", 0),
            ("teams-4.json", "rejected", "invalid_json", 0),
            ("teams-7.json", "rejected", "bad_field", 0),
            *((path, "rejected", "bad_name", 0) for path in [*invalid_names, "blank"]),
        ],
    )
    assert warehouse.read(TEAMS.name).count() == 1


def test_load_rejections_match_reference_sql(spark, odd_dir):
    expected_sql = f"SELECT response_id, table_name FROM ({LOAD_OUTCOMES}) WHERE outcome = 'rejected'"
    rejections_df = (
        load_rejections(spark, odd_dir).filter("reason != ''").drop("reason")
    )
    assert_rows_equal(rejections_df, run_sql(odd_dir, expected_sql).fetchall())


def test_invalid_value_rejects_entire_batch(spark, warehouse):
    batches_df = spark.sql(
        "VALUES (1, '7'), (1, NULL), (2, '8'), (2, '') AS t(batch_id, team_id)"
    )
    result = loading.load_flat_batches(warehouse, TEAMS.name, batches_df)
    assert (result.rows, result.rejected) == (2, 1)
    assert_rows_equal(result.appended().select("team_id"), [(7,), (None,)])
    rejected_df = spark.table(f"{warehouse.name}_audit.rejected_batches")
    assert_rows_equal(rejected_df, [("raw_teams", 2, "team_id", "")])


def test_flat_batch_load_is_idempotent_per_delivery_name(spark, warehouse):
    batches_df = spark.sql(
        "VALUES (1, '7'), (1, '7'), (2, 'n/a') AS t(batch_id, team_id)"
    )
    results = [
        loading.load_flat_batches(warehouse, TEAMS.name, batches_df, delivery=name)
        for name in ("monday", "monday", "tuesday")
    ]
    assert [(result.rows, result.rejected) for result in results] == [
        (2, 1),
        (0, 0),
        (2, 1),
    ]
    assert warehouse.read(TEAMS.name).count() == 4
    assert loading.get_response_receipts(warehouse).isEmpty()


def test_models_are_selected_in_dependency_order():
    build_order = [model.name for model in select_models()]
    assert sorted(build_order) == sorted(MODELS)
    for index, name in enumerate(build_order):
        assert not set(MODELS[name].reads) & set(build_order[index:])


def test_unknown_model_raises_before_building(spark, warehouse):
    with pytest.raises(ValueError, match="dim_referees"):
        build_models(warehouse, ["dim_teams", "dim_referees"])
    assert spark.catalog.listTables(f"{warehouse.name}_analytics") == []


def test_view_reflects_appends_but_table_requires_rebuild(spark, warehouse, caplog):
    report_df = record_build_report(warehouse, build_models(warehouse, ["dim_teams"]))
    assert_rows_equal(
        report_df,
        [("stg_teams", "view", 1, 0, False), ("dim_teams", "table", 2, 0, False)],
    )
    assert "empty: stg_teams, dim_teams" in caplog.text
    for day_offset, name in enumerate(["Old", "New"]):
        record = {"team_id": 1, "team_name": name, "ingested_at": day(day_offset)}
        warehouse.raw(TEAMS.name).append(make_df(spark, TEAMS, [record]))
        assert_rows_equal(warehouse.read("stg_teams").select("team_name"), [(name,)])
    assert warehouse.read("dim_teams").count() == 0
    assert build_models(warehouse, ["dim_teams"])["dim_teams"] == 1


def test_warehouse_reopens_from_stored_files(spark, odd_dir):
    original = Warehouse.scratch(spark, odd_dir)
    record_build_report(original, build_models(original, ["dim_leagues"]))
    reopened = Warehouse(spark, original.root.path, f"{original.name}_again")
    assert "dim_teams" not in register_stored_tables(reopened)
    for model in ("stg_leagues", "dim_leagues"):
        assert_rows_equal(reopened.read(model), original.read(model))
    assert spark.table(f"{reopened.name}_audit.builds").count() == 2


def test_descriptions_persist_across_rebuild_and_new_catalog(spark, warehouse):
    for _ in range(2):
        built_models = build_models(warehouse, ["dim_teams"])
    reopened = Warehouse(spark, warehouse.root.path, f"{warehouse.name}_again")
    register_stored_tables(reopened)
    columns = build_data_dictionary(warehouse, built_models).collect()
    assert all(
        "team_id" in row.model_description and row.column_description for row in columns
    )
    assert_rows_equal(build_data_dictionary(reopened, built_models), columns)
    for name in built_models:
        catalog_columns = spark.sql(f"DESCRIBE {warehouse.qualified(name)}").collect()
        assert all(row.comment for row in catalog_columns)


def test_data_dictionary_lists_all_columns_with_grain_and_tests(spark, odd_dir):
    columns = warehouse_catalog(spark, odd_dir).collect()
    models = {
        (row.model, row.materialization, row.row_count, row.row_count > 0)
        for row in columns
    }
    assert_rows_equal(models, run_sql(odd_dir, WAREHOUSE_REBUILD).fetchall())
    assert sum(len(row.tests.split(",")) for row in columns if row.tests) == 23
    grain_columns = [row for row in columns if row.in_grain]
    assert len(grain_columns) == 17 and all(
        row.column_name in row.model_description for row in grain_columns
    )
    assert all(row.column_description for row in columns)
    assert ("dim_teams", "modified_at", 6, "timestamp_ntz") in [
        row[:4] for row in columns
    ]


def test_warehouse_rejects_mismatched_history_or_location(
    spark, warehouse, odd_dir, tmp_path
):
    with pytest.raises(ValueError, match="created with history"):
        Warehouse(spark, warehouse.root.path, warehouse.name, odd_dir)
    with pytest.raises(ValueError, match="another place"):
        Warehouse(spark, str(tmp_path), warehouse.name)


def test_data_tests_detect_duplicates_and_nulls_in_stored_table(spark, warehouse):
    ids = [1, 1, 1, 2, None, None]
    warehouse.publish(
        "dim_leagues", make_df(spark, LEAGUES, [{"league_id": n} for n in ids])
    )
    result = run_data_tests(warehouse, ["dim_leagues"])
    assert not result.passed
    assert_rows_equal(
        result.report.select("test_name", "failures"), [("unique", 1), ("not_null", 2)]
    )


def test_daily_run_tests_models_without_rescanning_raw_tables(
    spark, odd_dir, monkeypatch
):
    scanned_files = []
    original_key_health = data_tests.key_health

    def key_health_spy(df, *args):
        scanned_files.extend(df.inputFiles())
        return original_key_health(df, *args)

    monkeypatch.setattr(data_tests, "key_health", key_health_spy)
    run_daily(Warehouse.scratch(spark, odd_dir), responses(spark), CORE_MODELS)
    assert scanned_files and all("/analytics/" in file for file in scanned_files)
    assert len(scanned_files) == len(set(scanned_files))


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_data_test_results_match_for_view_and_fresh_materialized_copy(
    spark, request, tables
):
    warehouse = Warehouse.scratch(spark, request.getfixturevalue(tables))
    materialized_result = run_data_tests(warehouse, just_built=build_models(warehouse))
    view_result = run_data_tests(warehouse)
    assert_rows_equal(materialized_result.report, view_result.report)
    assert materialized_result.row_counts == view_result.row_counts


def test_view_is_tested_directly_unless_materialized_copy_was_just_built(
    spark, warehouse
):
    built_models = build_models(warehouse, ["dim_teams"])
    null_name_row = {"team_id": 1}
    null_id_row = {"team_name": "Nobody"}
    warehouse.raw(TEAMS.name).append(
        make_df(spark, TEAMS, [null_name_row, null_id_row] * 2)
    )
    stale_result = run_data_tests(
        warehouse, built_models, just_built=build_models(warehouse, ["stg_teams"])
    )
    assert stale_result.failed_tests == {"stg_teams": 2}
    assert stale_result.row_counts == {"stg_teams": 2, "dim_teams": 0}
    rebuilt_result = run_data_tests(
        warehouse, built_models, just_built=build_models(warehouse, built_models)
    )
    assert rebuilt_result.failed_tests == {"stg_teams": 2, "dim_teams": 1}


def test_failed_load_skips_build_and_retry_loads_only_pending_responses(
    spark, warehouse
):
    record = {"id": 1, "name": "One"}
    responses_df = responses(
        spark,
        make_response(1, "teams", [record]),
        make_response(2, "leagues", [record]),
    )
    failing_body = F.expr("IF(entity = 'teams', raise_error('disk gone'), body)")
    with pytest.raises(ExceptionGroup, match="raw_teams"):
        run_daily(
            warehouse,
            responses_df.repartition(2).withColumn("body", failing_body),
            ["dim_teams"],
        )
    assert not spark.catalog.tableExists(warehouse.qualified("stg_teams"))

    for teams_added in (1, 0):
        summary_df = run_daily(warehouse, responses_df, ["dim_teams"]).summary
        assert_rows_equal(
            summary_df.filter("row_count > 0"),
            [
                ("raw_leagues", 0, 1, 0),
                ("raw_teams", teams_added, 1, 0),
                ("stg_teams", None, 1, 0),
                ("dim_teams", None, 1, 0),
            ],
        )
    runs_df = (
        warehouse.audit("runs", RUNS_SCHEMA)
        .read()
        .selectExpr("verdict", "error LIKE '%disk gone%'")
    )
    assert_rows_equal(runs_df, [("error", True), ("passed", None), ("passed", None)])


def test_late_or_replayed_batch_does_not_overwrite_newer_data(spark, warehouse):
    table = CurrentTable(warehouse.folder("current"), TEAMS)
    newer = {"team_id": 1, "team_name": "New", "ingested_at": day(2)}
    older = {
        "team_id": 1,
        "team_name": "Old",
        "team_acronym": "O",
        "ingested_at": day(1),
    }
    for batch in ([newer], [older, {"team_name": "Nobody"}], [], [older, newer]):
        table.merge(make_df(spark, TEAMS, batch))
    assert_rows_equal(
        table.read(), make_df(spark, TEAMS, [newer, {"team_name": "Nobody"}])
    )
    assert table.version == 2


def test_merge_looks_up_keys_once_and_scans_batch_twice(spark, warehouse):
    table = CurrentTable(warehouse.folder("current"), TEAMS)
    table.merge(
        make_df(spark, TEAMS, [{"team_id": n, "ingested_at": day()} for n in (1, 2)])
    )
    table.split = Mock(wraps=table.split)
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    batch_df = make_df(spark, TEAMS, [{"team_id": 1, "ingested_at": day(1)}])
    table.merge(batch_df.rdd.map(count_read).toDF(TEAMS.schema))
    assert (table.split.call_count, read_count.value) == (1, 2)
    assert_rows_equal(
        table.read().select("team_id", "ingested_at"), [(1, day(1)), (2, day())]
    )


def test_merge_does_not_rewrite_partition_with_only_stale_updates(spark, warehouse):
    def make_teams_df(day_by_id):
        return make_df(
            spark,
            TEAMS,
            [{"team_id": n, "ingested_at": day(day_by_id[n])} for n in day_by_id],
        )

    table = CurrentTable(
        warehouse.folder("100% new"),
        TEAMS,
        partition=partition_by_id_range("team_id", 10),
    )
    initial_day_by_id = dict.fromkeys([1, 2, 3, 11, 12, None], 1)
    table.merge(make_teams_df(initial_day_by_id))
    table.replace = Mock(wraps=table.replace)
    table.merge(make_teams_df({1: 2, 2: 0, 11: 0, None: 1, 21: 0}))
    assert sorted(table.changed_since(1)) == ["part=0", "part=2"]
    *_, retained_df = table.replace.call_args.args
    assert count_scanned_rows(retained_df, "team_id") == 3
    table.merge(make_teams_df({31: 0}))
    assert_rows_equal(
        table.read(), make_teams_df({**initial_day_by_id, 1: 2, 21: 0, 31: 0})
    )


@pytest.mark.parametrize("raw", [MATCHES, ROSTERS], ids=lambda raw: raw.name)
def test_merges_with_nulls_ties_and_duplicates_match_current_rows(
    spark, warehouse, raw
):
    table = CurrentTable(
        warehouse.folder("current"),
        raw,
        partition=partition_by_id_range(raw.key[0], 5, 8),
    )
    rows = generate_fuzz_history(random.Random(7), raw.schema, 300)
    for batch in ([], rows[::3], rows[1::3] * 2, [], rows[2::3] + rows[:20], rows):
        table.merge(make_df(spark, raw, batch))
    assert_rows_equal(table.read(), current_rows(make_df(spark, raw, rows), raw))
    assert table.version == 3


def test_incremental_refresh_matches_full_rebuild(spark, warehouse, odd_dir):
    for bucket in range(3):
        for table in (TOURNAMENTS, MATCHES, ROSTERS):
            batch_df = read_table(spark, odd_dir, table.name).filter(
                f"pmod(hash(*), 3) = {bucket}"
            )
            warehouse.raw(table.name).append(batch_df)
        ActivityMart(warehouse).refresh()
    mart = ActivityMart(warehouse)
    mart.refresh()
    assert mart.stored.version == 3
    refreshed_rows = spark.sql(f"SELECT * FROM {warehouse.qualified(MART)}").collect()
    build_models(warehouse, [MART])
    assert_rows_equal(refreshed_rows, warehouse.read(MART))


def test_refresh_skips_processed_raw_files_and_recovers_from_partial_failure(
    spark, warehouse, monkeypatch
):
    def append_raw(table, *records):
        warehouse.raw(table.name).append(make_df(spark, table, records))

    def fail_upsert(*_):
        raise OSError("power cut")

    match = {
        "match_id": 1,
        "tournament_id": 5,
        "match_status": "not_started",
        "ingested_at": day(),
    }
    append_raw(MATCHES, match, {**match, "match_id": 2})
    append_raw(ROSTERS, {"tournament_id": 5, "team_id": 1})
    ActivityMart(warehouse).refresh()
    # Corrupt the already processed files so that any attempt to reread them fails.
    for file in Path(warehouse.root.path).glob("raw/*/v*/*.parquet"):
        file.write_text("unreadable")

    append_raw(TOURNAMENTS, {"tournament_id": 5})
    append_raw(MATCHES, {**match, "match_status": "finished", "ingested_at": day(1)})
    append_raw(
        ROSTERS, *({"tournament_id": 5, "team_id": team_id} for team_id in (1, 2))
    )
    failing_mart = ActivityMart(warehouse)
    monkeypatch.setattr(failing_mart.counts, "upsert", fail_upsert)
    with pytest.raises(OSError, match="power cut"):
        failing_mart.refresh()
    ActivityMart(warehouse).refresh()
    assert [row[-4:] for row in warehouse.read(MART).collect()] == [(2, 2, 1, 1)]


def test_backfill_uses_latest_lineup_and_keeps_teams_without_players(spark, warehouse):
    def make_roster_row(team_id, player_id=None, day_offset=0):
        ids = {"tournament_id": 1, "team_id": team_id, "player_id": player_id}
        return {**ids, "ingested_at": day(day_offset)}

    warehouse.raw(ROSTERS.name).append(
        make_df(spark, ROSTERS, [*map(make_roster_row, (1, 1, 2, None))])
    )
    feed = [
        make_roster_row(1, 10),
        make_roster_row(1, 11, 1),
        make_roster_row(1, 11, 1),
        make_roster_row(1, 12, 1),
    ]
    feed += [
        make_roster_row(None, 13),
        make_roster_row(2, 20),
        make_roster_row(2, day_offset=1),
        make_roster_row(3, 30),
    ]
    players_df = backfill_players(warehouse, make_df(spark, ROSTERS, feed))
    assert_rows_equal(
        players_df.select("team_id", "player_id"),
        [(1, 11), (1, 12), (2, None), (None, None)],
    )
    assert_rows_equal(
        warehouse.read(UNLISTED_PLAYERS_TABLE).select("team_id", "player_id"), [(3, 30)]
    )


def test_cli_loads_json_files_then_builds_and_tests_models(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    warehouse_args = [str(tmp_path / "ware house"), "--name", "by_command"]
    landing_args = [str(landing_dir), "--json"]
    model_args = ["--select", "stg_teams", "dim_teams"]

    (landing_dir / "teams-1.json").write_text(json.dumps([{"id": 1, "name": "Ants"}]))
    assert cli.main(["daily", *warehouse_args, *landing_args, *model_args]) == 0
    (landing_dir / "teams-2.json").write_text(json.dumps([{"id": 2}]))
    (landing_dir / "teams-3.json").write_text("{}")
    assert (
        cli.main(["follow", *warehouse_args, *landing_args, "--batch-bytes", "30"]) == 0
    )
    assert (
        cli.main(["load", *warehouse_args, *landing_args, "--table", "raw_teams"]) == 0
    )
    assert cli.main(["build", *warehouse_args, *model_args]) == 0
    assert cli.main(["test", *warehouse_args]) == cli.EXIT_TESTS_FAILED
    assert cli.main(["rejected", *warehouse_args]) == 0
    assert cli.main(["describe", *warehouse_args, *model_args]) == 0
    stdout = capsys.readouterr().out
    assert "raw_teams: 0 rows loaded" in stdout and "not_a_list" in stdout
    assert_rows_equal(
        spark.table("by_command_raw.raw_teams").select("team_id"), [(1,), (2,)]
    )


def test_cli_streams_table_from_raw_tables(spark, tmp_path, capsys):
    tables = {
        "raw_matches": [played(1, 2)],
        "raw_teams": [{"team_id": 2, "team_acronym": "TWO"}],
    }
    warehouse_args = [
        f"{tmp_path}/root",
        "--name",
        "streamed",
        "--history",
        write_data_folder(tmp_path, tables),
    ]
    assert cli.main(["stream", *warehouse_args, "live_team_match_results"]) == 0
    assert "TWO" in capsys.readouterr().out


def test_cli_writes_query_result(spark, odd_dir, tmp_path):
    assert (
        cli.main(["query", "raw_row_counts", odd_dir, "--output", f"{tmp_path}/counts"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 5
