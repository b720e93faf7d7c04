"""Tests for bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from matchyard.llm import fingerprints
from matchyard.llm.fingerprints import sketch
from matchyard.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import get_physical_plan


def collect_estimates(spark, pairs):
    sketches_df = create_local_df(spark, pairs, "a string, b string").select(
        sketch("a").alias("a"), sketch("b").alias("b")
    )
    return sketches_df.select(
        fingerprints.estimate_jaccard("a", "b"),
        fingerprints.estimate_containment("a", "b"),
        fingerprints.estimate_distinct_shingles("a"),
    ).collect()


def test_estimates_for_short_texts_are_exact(spark):
    pairs = [
        ("a b c d e f g", "B  c d e f g h i"),
        ("a b", "a b"),
        ("a b", "ab"),
        ("x " * 99, ""),
    ]
    expected = [(2 / 5, 2 / 3, 3), (1, 1, 1), (0, 0, 1), (0, 0, 1)]
    assert collect_estimates(spark, [*pairs, (None, " ")]) == [*expected, (1, 1, 0)]


def test_estimates_for_long_texts_are_close_and_unbiased(spark):
    word_lists = [generate_text(seed, 3004).split() for seed in range(40)]
    estimates = collect_estimates(
        spark, [(" ".join(words[:2004]), " ".join(words[500:])) for words in word_lists]
    )
    for values, expected in zip(zip(*estimates), (1500 / 3000, 1500 / 2000, 2000)):
        assert list(values) == pytest.approx([expected] * 40, rel=0.35)
        assert sum(values) / 40 == pytest.approx(expected, rel=0.05)


def test_merged_partial_sketches_equal_full_sketch(spark):
    words = generate_text(1, 3 * fingerprints.SHINGLES_PER_PART).split()
    chunks = [
        " ".join(words[start : start + 1004]) for start in range(0, len(words), 1000)
    ]
    rows = [*((1, chunk) for chunk in chunks * 2), (1, None), (None, "")]
    sketches_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "sketch", sketch("text")
    )
    merge_expr = fingerprints.merge(
        *(sketch(F.lit(" ".join(part))) for part in (words[:104], words[100:]))
    )
    full_sketch, merged_sketch = (
        spark.range(1).select(sketch(F.lit(" ".join(words))), merge_expr).first()
    )
    assert len(full_sketch) == fingerprints.SKETCH_SIZE and merged_sketch == full_sketch
    assert dict(
        fingerprints.merge_sketches_by_key(sketches_df, ["doc_id"]).collect()
    ) == {1: full_sketch, None: []}


def test_sketch_with_large_k_includes_every_shingle_of_long_text(spark):
    num_words = 2 * fingerprints.SHINGLES_PER_PART + 5
    sketch_size_df = documents(spark, [generate_text(2, num_words)]).select(
        F.size(sketch("text", k=num_words))
    )
    assert sketch_size_df.first() == (num_words - 4,)


def test_edge_case_sketches_round_trip_through_hex_and_are_deterministic(spark):
    sketches_df = documents(spark, EDGE_CASE_TEXTS * 2).select(
        sketch("text").alias("sketch")
    )
    round_trip_df = sketches_df.select(
        "sketch", fingerprints.from_hex(fingerprints.to_hex("sketch"))
    )
    rows = round_trip_df.collect()
    assert all(original == decoded for original, decoded in rows)
    assert rows[: len(EDGE_CASE_TEXTS)] == rows[len(EDGE_CASE_TEXTS) :]
    assert "Python" not in get_physical_plan(round_trip_df)


def test_empty_input_produces_no_sketches(spark):
    sketches_df = documents(spark, []).withColumn("sketch", sketch("text"))
    assert fingerprints.merge_sketches_by_key(sketches_df, ["doc_id"]).collect() == []
