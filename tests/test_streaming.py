"""Test that streaming jobs match batch results regardless of arrival order or interruptions."""

import random
import uuid
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from matchyard.history.periods import status_changes
from matchyard.operators.versions import current_rows
from matchyard.plans import marts
from matchyard.plans.loading import load_responses, get_rejected_responses
from matchyard.plans.warehouse import Warehouse
from matchyard.schemas import LEAGUES, MATCHES, RESPONSES_SCHEMA, TEAMS
from matchyard.sinks.folders import Folder
from matchyard.sinks.tables import KeyedTable, partition_by_id_range
from matchyard.streaming import ingest
from matchyard.streaming import matches as live
from matchyard.streaming.jobs import read_parquet_stream
from tests.support.compare import assert_rows_equal
from tests.support.folders import generate_fuzz_history
from tests.support.rows import day, make_df, played, make_response, responses

SMALL_RANGES = partition_by_id_range("match_id", span=200)


class Inbox:
    """A landing directory for Parquet files and the stream that reads from it."""

    def __init__(self, spark, folder, schema):
        folder.mkdir(exist_ok=True)
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def deliver(self, records):
        make_df(self.spark, self.schema, records).write.parquet(
            f"{self.folder}/{uuid.uuid4()}"
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path, MATCHES.schema)


def fail_before_publishing(table, job, stream):
    """Run `job` and inject a failure just before it commits to `table`."""
    original_move = Folder.move_to

    def failing_move(source, target):
        if f"/{table}/" in target.path:
            raise OSError("power cut")
        original_move(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "move_to", failing_move)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(stream)


def teams(spark):
    return make_df(
        spark, TEAMS, [{"team_id": 1, "team_acronym": "ONE", "team_location": "DE"}]
    )


JOBS_AND_BATCH_RESULTS = {
    "latest": (
        lambda warehouse: live.LatestMatches(warehouse, SMALL_RANGES),
        lambda raw: current_rows(raw, MATCHES),
    ),
    "team results": (
        lambda warehouse: live.TeamMatchResults(
            warehouse, teams(warehouse.spark), SMALL_RANGES
        ),
        lambda raw: marts.team_match_results(
            marts.match_opponents(current_rows(raw, MATCHES)), teams(raw.sparkSession)
        ),
    ),
    "counts": (
        lambda warehouse: live.TournamentCounts(warehouse, SMALL_RANGES),
        lambda raw: marts.match_counts(current_rows(raw, MATCHES)),
    ),
    "statuses": (
        lambda warehouse: live.StatusChanges(warehouse, SMALL_RANGES),
        status_changes,
    ),
}


@pytest.mark.parametrize("name", JOBS_AND_BATCH_RESULTS)
def test_stream_matches_batch_after_out_of_order_input_and_failure(
    spark, warehouse, inbox, name
):
    make_job, run_batch = JOBS_AND_BATCH_RESULTS[name]
    rows = generate_fuzz_history(random.Random(5), MATCHES.schema, 400)
    inbox.deliver(rows[::2])
    make_job(warehouse).catch_up(inbox.stream)
    rows_before_failure = make_job(warehouse).read().collect()

    inbox.deliver(rows[1::2] + rows[:20])
    job = make_job(warehouse)
    fail_before_publishing(job.name, job, inbox.stream)
    assert_rows_equal(make_job(warehouse).read(), rows_before_failure)

    make_job(warehouse).catch_up(inbox.stream)
    assert_rows_equal(
        make_job(warehouse).read(), run_batch(make_df(spark, MATCHES, rows))
    )
    catalog_df = spark.sql(f"SELECT * FROM {warehouse.qualified(job.name)}")
    assert_rows_equal(catalog_df, make_job(warehouse).read())


@pytest.mark.parametrize(
    "name, step", [("team results", "match_opponents"), ("counts", "match_counts")]
)
def test_only_changed_matches_are_reprocessed(
    spark, warehouse, monkeypatch, name, step
):
    job = JOBS_AND_BATCH_RESULTS[name][0](warehouse)
    stored = [
        played(1, 2, match_id=n, tournament_id=5, ingested_at=day()) for n in range(50)
    ]
    job.take_in(make_df(spark, MATCHES, stored))
    processed_ids = set()
    original_step = getattr(marts, step)

    def spy_step(matches, *args):
        processed_ids.update(row.match_id for row in matches.collect())
        return original_step(matches, *args)

    monkeypatch.setattr(marts, step, spy_step)
    job.take_in(
        make_df(spark, MATCHES, [stored[8], {**stored[7], "ingested_at": day(1)}])
    )
    assert processed_ids == {7}


def test_team_results_change_log_avoids_rescanning_stored_matches(spark, warehouse):
    make_job, run_batch = JOBS_AND_BATCH_RESULTS["team results"]
    job = make_job(warehouse)
    initial = [played(1, 2, match_id=n, ingested_at=day(1)) for n in (1, 2, 3)]
    updates = [
        played(3, 1, match_id=n, ingested_at=day(d))
        for n, d in [(1, 2), (2, 0), (4, 0)]
    ]
    job.take_in(make_df(spark, MATCHES, initial))
    job.current.split = Mock(wraps=job.current.split)
    job.take_in(make_df(spark, MATCHES, updates))
    assert job.current.split.call_count == 1
    assert_rows_equal(
        job.current.changes_since(1).select("match_id", "weight"), [(1, 1), (4, 1)]
    )
    assert_rows_equal(job.read(), run_batch(make_df(spark, MATCHES, initial + updates)))


def test_team_results_catch_up_on_merges_logged_with_or_without_replaced_rows(
    spark, warehouse
):
    make_job, run_batch = JOBS_AND_BATCH_RESULTS["team results"]
    rows = generate_fuzz_history(random.Random(9), MATCHES.schema, 300)
    job = make_job(warehouse)
    job.take_in(make_df(spark, MATCHES, rows[::3]))
    for log_replaced, batch in (
        (True, rows[1::3]),
        (False, rows[2::3] * 2 + rows[:20]),
    ):
        job.current.log_replaced = log_replaced
        job.current.merge(make_df(spark, MATCHES, batch))
    make_job(warehouse).take_in(make_df(spark, MATCHES, []))
    assert_rows_equal(
        make_job(warehouse).read(), run_batch(make_df(spark, MATCHES, rows))
    )


def shuffled_files(plan, below_shuffle=False):
    if below_shuffle and plan.nodeName().startswith("Scan parquet"):
        yield from plan.relation().inputFiles()
    for index in range(plan.children().size()):
        child = plan.children().apply(index)
        yield from shuffled_files(child, below_shuffle or plan.nodeName() == "Exchange")


def test_unchanged_stored_rows_are_not_shuffled(
    spark, warehouse, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    make_job, run_batch = JOBS_AND_BATCH_RESULTS["team results"]
    job = make_job(warehouse)
    initial = [played(1, 2, match_id=n, ingested_at=day()) for n in range(0, 2000, 50)]
    updates = [
        played(3, 1, match_id=n, ingested_at=day(1)) for n in range(0, 2000, 125)
    ]
    job.take_in(make_df(spark, MATCHES, initial))
    stored_files = {*job.current.read().inputFiles(), *job.table.read().inputFiles()}
    shuffle_inputs = set()
    original_write = KeyedTable._write

    def spy_write(table, partitions, df, *args):
        shuffle_inputs.update(shuffled_files(df._jdf.queryExecution().executedPlan()))
        original_write(table, partitions, df, *args)

    monkeypatch.setattr(KeyedTable, "_write", spy_write)
    job.take_in(make_df(spark, MATCHES, updates))
    assert shuffle_inputs and not shuffle_inputs & stored_files
    assert_rows_equal(job.read(), run_batch(make_df(spark, MATCHES, initial + updates)))


@pytest.mark.parametrize("name", ["team results", "counts"])
def test_newer_version_retracts_rows_idempotently(spark, warehouse, name):
    job = JOBS_AND_BATCH_RESULTS[name][0](warehouse)
    initial_version = played(1, 2, match_id=1, tournament_id=5, ingested_at=day(1))
    job.take_in(make_df(spark, MATCHES, [initial_version]))
    assert not job.read().isEmpty()
    for _ in range(2):
        job.take_in(make_df(spark, MATCHES, [{"match_id": 1, "ingested_at": day(2)}]))
        assert job.read().isEmpty()


@pytest.mark.parametrize("history_is_one_file", [True, False])
def test_raw_stream_reads_history_and_new_rows(
    spark, odd_dir, tmp_path, history_is_one_file
):
    make_df(spark, MATCHES, [{"match_id": 1}]).write.parquet(
        f"{tmp_path}/raw_matches.parquet"
    )
    warehouse = Warehouse.scratch(
        spark, odd_dir if history_is_one_file else str(tmp_path)
    )
    load_responses(
        warehouse,
        MATCHES.name,
        responses(spark, make_response(1, "matches", [{"id": 999}])),
    )
    job = live.LatestMatches(warehouse)
    job.catch_up()
    assert_rows_equal(job.read(), current_rows(warehouse.read(MATCHES.name), MATCHES))


def test_running_stream_processes_backlog_in_multiple_batches(spark, warehouse, inbox):
    for day_offset, status in enumerate(["not_started", "finished"]):
        version = {"match_status": status, "ingested_at": day(day_offset)}
        inbox.deliver([{"match_id": 1, "tournament_id": 5, **version}])
    stream = read_parquet_stream(
        spark, str(inbox.folder), MATCHES.schema, max_batch_bytes=1
    )
    job = live.TournamentCounts(warehouse)
    query = job.start(stream, every="1 second")
    try:
        query.processAllAvailable()
        assert query.lastProgress.batchId >= 1
    finally:
        query.stop()
    assert_rows_equal(job.read(), [(5, 1, 1, 0)])


def test_distinct_versions_deduplicates_late_arrivals(spark, warehouse, inbox):
    running = {"match_status": "running"}
    finished = {"match_status": "finished"}
    assert live.DistinctVersions(warehouse).read().isEmpty()
    for batch in (
        [running, running],
        [finished],
        [{**running, "ingested_at": day(900)}],
    ):
        inbox.deliver(batch)
        live.DistinctVersions(warehouse).catch_up(inbox.stream)
    expected = make_df(spark, MATCHES, [running, finished]).drop("ingested_at")
    assert_rows_equal(live.DistinctVersions(warehouse).read(), expected)


def test_each_row_counts_in_seven_sliding_windows_even_if_late(warehouse, inbox):
    for timestamps in ([day(400), day(1), None], [day(1, microseconds=-1), day(1)]):
        inbox.deliver([{"ingested_at": ts} for ts in timestamps])
        ingest.LeagueWindows(warehouse).catch_up(inbox.stream)
    expected = Counter(
        day(row_day - offset) for row_day in (400, 1, 0, 1) for offset in range(7)
    )
    windows = ingest.LeagueWindows(warehouse).read()
    assert_rows_equal(windows.select("window_start", "row_count"), expected.items())


def test_late_row_merges_two_load_runs(spark, warehouse):
    raw_table = warehouse.raw(LEAGUES.name)
    last_ts = day(minutes=90, microseconds=1)
    for timestamps, runs in (
        ([day(), day(minutes=60), last_ts, None], 3),
        ([day(minutes=30)], 2),
    ):
        raw_table.append(
            make_df(spark, LEAGUES, [{"ingested_at": ts} for ts in timestamps])
        )
        ingest.LoadRuns(warehouse).catch_up()
        assert ingest.LoadRuns(warehouse).read().count() == runs
    assert_rows_equal(
        ingest.LoadRuns(warehouse).read(),
        [
            ("raw_leagues", day(), day(minutes=60), 3, 3),
            ("raw_leagues", last_ts, last_ts, 1, 1),
        ],
    )


def test_responses_load_exactly_once_after_partial_commit_failure(
    spark, warehouse, tmp_path
):
    inbox = Inbox(spark, tmp_path, RESPONSES_SCHEMA)
    body = [{"id": 1, "teams": [{"id": 2}]}]
    inbox.deliver(
        [
            *(make_response(n, "tournaments", body) for n in (1, 2)),
            make_response(3, "teams", "{}"),
        ]
    )
    fail_before_publishing(
        "raw_tournament_rosters", ingest.RawLoad(warehouse), inbox.stream
    )
    for _ in range(2):
        ingest.RawLoad(warehouse).catch_up(inbox.stream)
    assert_rows_equal(
        ingest.RawLoad(warehouse)
        .read()
        .select("table_name", "record_id", "roster_team_id"),
        [("raw_tournaments", 1, None), ("raw_tournament_rosters", 1, 2)] * 2,
    )
    assert_rows_equal(
        get_rejected_responses(warehouse), [(3, "raw_teams", "not_a_list", "{}")]
    )
