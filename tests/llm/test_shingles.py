"""Test single-round and multi-round shingle frequency counting."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from matchyard.llm import batches, shingles
from matchyard.llm.jaccard import group_near_duplicates
from matchyard.runtime import PARTITIONS_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.llm.test_jaccard import generate_near_duplicates, reference_groups
from tests.support.compare import assert_rows_equal


def test_three_round_ranking_matches_single_round(spark, configure, monkeypatch):
    configure(PARTITIONS_SETTING, "8")
    docs = documents(spark, generate_near_duplicates(3, 200) + EDGE_CASE_TEXTS)
    single_round = sorted(
        shingles.rank_shingles_by_frequency(docs, 5, Fraction(1, 2)).collect()
    )
    monkeypatch.setattr(shingles, "FAN_OUT", 2)
    assert (
        sorted(shingles.rank_shingles_by_frequency(docs, 5, Fraction(1, 2)).collect())
        == single_round
    )
    assert sum(row.shingles is not None for row in single_round) > 100


def test_groups_match_reference_with_more_shards_than_tasks(spark, monkeypatch):
    monkeypatch.setattr(shingles, "FAN_OUT", 5)
    monkeypatch.setattr(batches, "MAX_TASKS", 3)
    texts = generate_near_duplicates(4, 200) + EDGE_CASE_TEXTS
    actual = group_near_duplicates(documents(spark, texts), shard_bytes=17_000)
    assert_rows_equal(actual, reference_groups(dict(enumerate(texts))))


def test_shard_fan_out_is_bounded_for_large_corpus():
    corpus_bytes = 100 * 10**12
    first_round = shingles._CountingRound.first(
        corpus_bytes // shingles.SHARD_BYTES, 8 * corpus_bytes
    )
    slots = np.unique(
        np.random.default_rng(0).integers(first_round.slots, size=100_000)
    )
    requests = first_round.questions(
        pa.scalar(7, pa.int32()), slots, np.ones_like(slots)
    )
    assert len(requests) <= shingles.FAN_OUT and first_round.following().stride == 1
