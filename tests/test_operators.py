"""Test generic operators against brute-force results and check how their plans handle skew."""

import math
import random
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from matchyard.operators import numbering
from matchyard.operators import sets as set_operators
from matchyard.operators.graph import connected_components, page_rank
from matchyard.operators.joins import lookup_join
from matchyard.operators.percentiles import exact_percentiles
from matchyard.operators.sets import find_similar_sets
from matchyard.operators.timeline import Timeline
from matchyard.operators.versions import current_rows, latest_per_key
from matchyard.runtime import PARTITIONS_SETTING, create_local_df
from matchyard.schemas import LEAGUES, MATCHES
from matchyard.sources.tables import read_current
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.rows import day, make_df


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"ingested_at": day(2), "modified_at": day(0)}, {"ingested_at": day(1)}),
        (
            {"ingested_at": None},
            {"ingested_at": day(9), "league_name": "never filled in"},
        ),
        (
            {"modified_at": day(2), "league_name": "a"},
            {"modified_at": day(1), "league_name": "b"},
        ),
        ({"league_name": None}, {"league_name": "z"}),
        ({"league_name": "\U0001f41d"}, {"league_name": "Ａ"}),
    ],
)
def test_current_rows_follows_version_precedence(spark, winner, loser):
    history_df = make_df(spark, LEAGUES, [loser, winner, loser, winner])
    assert_rows_equal(
        current_rows(history_df, LEAGUES), make_df(spark, LEAGUES, [winner])
    )


def test_read_current_prunes_rows_and_columns_before_single_shuffle(spark, odd_dir):
    plan = get_physical_plan(read_current(spark, odd_dir, MATCHES, ["match_status"]))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in after_shuffle and "WindowGroupLimit" in before_shuffle
    assert "scheduled_at" not in plan


def test_lookup_join_uses_skew_join_when_broadcast_is_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "md5(string(id)) h"
    )
    lookup = latest_per_key(
        spark.range(900).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
    )
    joined = lookup_join(df, lookup, ["key"])
    assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


def test_timeline_splits_hot_keys_and_matches_sequential_results(spark, hot_keys):
    rng = random.Random(1)
    sizes = {None: 150, 1: 60, 2: 9, 3: 1}
    series = {
        key: rng.choices([None, 1, 2], [12, 1, 1], k=size)
        for key, size in sizes.items()
    }
    records = [
        (key, *pair) for key, values in series.items() for pair in enumerate(values)
    ]
    df = create_local_df(
        spark, rng.sample(records, len(records)), "key int, at int, value int"
    )
    timeline = Timeline.of(df, ["key"], ["at"])
    assert (
        max(
            size
            for _, size in timeline.hot.groupBy(numbering.BLOCK_COLUMN)
            .count()
            .collect()
        )
        < 60
    )

    expected = []
    for key, values in series.items():
        totals = accumulate(value or 0 for value in values)
        last_known = accumulate(values, lambda previous, value: value or previous)
        runs = [
            run_id
            for run_id, (_, run) in enumerate(groupby(values), start=1)
            for _ in run
        ]
        columns = zip(
            values, totals, last_known, [None] * 40 + values, [*values[1:], None], runs
        )
        expected += [(key, position, *row) for position, row in enumerate(columns)]
    actual = (
        timeline.running_totals(total="coalesce(value, 0)")
        .last_known("known", "value")
        .lag("far_back", "value", 40)
        .lag("next", "value", -1)
        .number_runs("run", ["value"])
    )
    assert_rows_equal(actual.rows(), expected)


def test_assign_chunks_fills_chunks_when_duplicates_span_boundaries(spark):
    values = [None] * 4 + [5] * 40 + list(range(9))
    df = create_local_df(
        spark, [(value,) for value in values], "value int"
    ).repartition(5)
    chunks = numbering.assign_chunks(df, numbering.asc_nulls_last("value"), 7)
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert_rows_equal(
        chunks, [(*divmod(i, 7), value) for i, value in enumerate(sorted_values)]
    )


@pytest.mark.parametrize(("page", "size"), [(1, 3), (2, 4_000), (3, 4_000), (4, 4_000)])
def test_get_page_preserves_order_at_small_and_large_offsets(spark, page, size):
    actual = numbering.get_page(spark.range(8_003), [F.desc("id")], page, size)
    all_rows = list(enumerate(reversed(range(8_003)), start=1))
    assert_rows_equal(actual, all_rows[(page - 1) * size : page * size])


def test_rejects_invalid_page_number_and_chunk_size(spark):
    with pytest.raises(ValueError):
        numbering.get_page(spark.range(1), [F.asc("id")], page=0)
    with pytest.raises(ValueError):
        numbering.assign_chunks(spark.range(1), [F.asc("id")], 0)


def test_exact_percentiles_use_nearest_rank(spark):
    groups = {None: list(range(100)), "ties": [-1, 3, 3, 3, 8], "one": [4]}
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = create_local_df(spark, records, "key string, value int")
    assert_rows_equal(
        exact_percentiles(df, ["key"], "value", [7, 50, 99]),
        [
            (
                key,
                len(values),
                *(values[math.ceil(len(values) * p / 100) - 1] for p in (7, 50, 99)),
            )
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    sets = [{0, *rng.sample(range(14), rng.randrange(1, 11))} for _ in range(70)]
    sets += sets[:5] + [max(sets, key=len)] * 150
    rows = [(owner, member) for owner, members in enumerate(sets) for member in members]
    actual = find_similar_sets(
        create_local_df(spark, rows, "owner int, member int"), threshold, min_size=3
    )
    all_pairs = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= 3
    ]
    assert_rows_equal(actual, [pair for pair in all_pairs if pair[-1] >= threshold])


def test_find_similar_sets_spreads_hot_member_across_partitions(
    spark, configure, monkeypatch
):
    join_results = []
    original_join = set_operators._join_by_member

    def spy_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    configure(PARTITIONS_SETTING, "8")
    monkeypatch.setattr(set_operators, "OWNERS_PER_BLOCK", 10)
    monkeypatch.setattr(set_operators, "_join_by_member", spy_join)
    sets = [set(random.Random(seed).sample(range(30), 12)) for seed in range(200)]
    rows = [(owner, member) for owner, members in enumerate(sets) for member in members]
    actual = find_similar_sets(
        create_local_df(spark, rows, "owner long, member long"), 0.5
    )
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(range(200), 2)]
    assert_rows_equal(
        actual.drop("similarity"), [pair for pair in overlaps if pair[-1] >= 8]
    )
    partitions = (
        join_results[0]
        .select("member", F.spark_partition_id().alias("task"))
        .distinct()
    )
    assert partitions.groupBy("member").count().agg(F.max("count")).first()[0] >= 3


def test_connected_components_handles_long_chains_and_isolated_nodes(spark):
    chain = random.Random(4).sample(range(100), 100)
    star = [(500, node) for node in range(400, 440)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (900, 900),
        (None, 901),
        (None, None),
    ]
    actual = connected_components(create_local_df(spark, edges, "a long, b long"))
    assert_rows_equal(actual, by_hand.components(edges))


def test_page_rank_redistributes_dangling_node_scores(spark):
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (4, 1), (2, 1), (5, 6)]
    df = create_local_df(spark, edges, "source long, target long").withColumn(
        "weight", F.lit(1)
    )
    scores = dict(page_rank(df, iterations=7).select("node", "score").collect())
    assert scores == pytest.approx(by_hand.page_rank(edges, 7), abs=1e-12)
