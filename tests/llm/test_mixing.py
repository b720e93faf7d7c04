"""Test per-source targets, budget fitting and seeded document sampling."""

import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest

from matchyard.llm import queries
from matchyard.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    explode_copies,
)
from matchyard.runtime import PARTITIONS_SETTING, create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    read_rows,
    split_words,
    with_conflicting_columns,
    write_documents,
)

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle([1, 2, 3]))), {}
    while weights:
        budget_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            s: 3 * sizes[s]
            for s in weights
            if budget_per_weight * weights[s] > 3 * sizes[s]
        }
        targets |= capped or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_fit_budget_matches_brute_force_optimum():
    rng = random.Random(2)
    for seed in range(300):
        lengths = np.array(sorted(rng.sample(range(40), 4)))
        counts = np.array(rng.choices(range(1, 6), k=4))
        budget = rng.randrange(lengths @ counts + 1)
        sums = {
            int(lengths @ choice) for choice in product(*(range(n + 1) for n in counts))
        }
        selected_counts = fit_budget(lengths, counts, budget, seed)
        assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
        assert lengths @ selected_counts == min(
            sums, key=lambda total: (abs(total - budget), total)
        )


def test_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 3000)
    counts = np.full(2999, 10**6)
    budget = int(lengths @ counts) * 2 // 5 + 17
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.4, abs=0.05)


@pytest.mark.parametrize("odd", [False, True])
def test_each_source_is_within_tolerance_of_target(spark, sample_dir, tmp_path, odd):
    texts = [*EDGE_CASE_TEXTS, *("word " * (n % 23) for n in range(200))]
    sources = cycle(["b", None, "B", "é", ""])
    rows = [
        (-1, "tiny", "z"),
        (-2, None, "void"),
        *zip(range(len(texts)), texts, sources),
    ]
    data_dir = write_documents(tmp_path, rows) if odd else sample_dir
    mixed = {row.doc_id: row for row in queries.source_mix(spark, data_dir).collect()}
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in read_rows(data_dir):
        row = mixed[doc["doc_id"]]
        assert row.size == len(split_words(doc["text"]))
        assert row.taken in [row.size * copies for copies in range(4)]
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    for row in mixed.values():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= (
            max_doc_sizes[row.source] / 2 + 1 if odd else 20
        )


def test_sampling_depends_on_seed_not_partitioning(spark, configure):
    docs = create_local_df(
        spark, [(doc_id, "hot", 7) for doc_id in range(300)], DOC_SIZE_SCHEMA
    )

    def sample_doc_ids(df, seed):
        exploded = explode_copies(mix_sources(df, {"hot": 1}, budget=700, seed=seed))
        return sorted(row.doc_id for row in exploded.collect())

    baseline = sample_doc_ids(docs, seed=1)
    assert len(baseline) == 100 and baseline != sample_doc_ids(docs, seed=2)
    configure(PARTITIONS_SETTING, "7")
    assert sample_doc_ids(docs.repartition(5), seed=1) == baseline


def test_handles_nulls_duplicates_unweighted_sources_and_conflicting_columns(spark):
    rows = [
        (1, None, 5),
        (1, None, 5),
        (None, None, 5),
        (2, None, None),
        (3, "unweighted", 9),
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOC_SIZE_SCHEMA)
    ).selectExpr("*", "'old' AS Copies")
    mixed = mix_sources(docs, {None: 1}, budget=20)
    assert all(map(clashes_survive, mixed.collect()))
    exploded = explode_copies(mixed).collect()
    assert Counter((row.source, row.size) for row in exploded) == {
        (None, 5): 4,
        (None, None): 1,
    }


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_cutoff_within_duplicate_rows_selects_exact_count(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    docs = create_local_df(
        spark, list(product([1, 2, None], ["a", None], [3])) * 10, DOC_SIZE_SCHEMA
    )
    mixed = mix_sources(docs, {"a": 14, None: 57}, budget=3 * 71).collect()
    expected = {("a", 0): 16, ("a", 1): 14, (None, 1): 3, (None, 2): 27}
    assert Counter((row.source, row.copies) for row in mixed) == expected


def test_mixing_does_not_shuffle_documents(spark, sample_dir, capsys):
    docs = queries.read(spark, sample_dir).withColumnRenamed("n_chars", "size")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, [1, 2]))
    mixed.collect()
    mixed.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final_plan and "hashpartitioning" not in final_plan


def test_oversized_budget_caps_copies_at_max_epochs(spark):
    docs = create_local_df(spark, [(1, "a", 5), (2, "b", 70)], DOC_SIZE_SCHEMA)
    mixed = mix_sources(docs, {"a": 0.3, "b": 0.7}, budget=10_000, max_epochs=2)
    assert [row.copies for row in mixed.collect()] == [2, 2]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.source_mix(spark, write_documents(tmp_path, [])).collect() == []
