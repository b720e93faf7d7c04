"""Test the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from matchyard.llm import jaccard, queries
from matchyard.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    generate_text,
    read_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import by_hand
from tests.support.compare import assert_rows_equal


def shingles(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_links(sets, threshold):
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    scored_pairs = (
        (a, b, n, n / (len(sets[a]) + len(sets[b]) - n)) for a, b, n in overlaps if n
    )
    return [pair for pair in scored_pairs if pair[-1] >= threshold]


def reference_groups(texts, similarity=SimilarityConfig()):
    sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    edges = [pair[:2] for pair in reference_links(sets, similarity.threshold)]
    component_ids = {
        node: component for node, component, _ in by_hand.components(edges)
    }
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id, doc_id))
        for doc_id, shingle_set in sets.items()
    ]


def generate_near_duplicates(seed, count):
    """Generate clusters of texts with similarities spread around 0.75 by editing earlier texts."""
    rng = random.Random(seed)
    texts = [
        generate_text(f"{seed} {length}", length).split()
        for length in (3, 12, 40, 90, 150)
    ]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text[pos : pos + rng.randrange(2)] = rng.choice([[], ["the"], ["OF", "é"]])
        texts.append(text)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(0.5, 2)],
    ids=["strict", "loose"],
)
def test_groups_match_all_pairs_reference(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 5)
    texts = (
        generate_near_duplicates(8, 300) + EDGE_CASE_TEXTS * 2 + ["É b", "é b", "é B"]
    )
    actual = group_near_duplicates(
        documents(spark, texts), similarity, shard_bytes=50_000
    )
    assert_rows_equal(actual, reference_groups(dict(enumerate(texts)), similarity))


def test_finds_each_similar_pair_of_distinct_sets_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", 5)
    pair_at_threshold = [generate_text(9, 7), generate_text(9, 8)]
    sets = list(
        map(
            shingles,
            texts := [*pair_at_threshold, *generate_near_duplicates(9, 300), None],
        )
    )
    pairs, members = find_similar_pairs(documents(spark, texts))
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    expected = reference_links(
        {canonical_id: sets[canonical_id] for canonical_id in canonical_ids}, 0.75
    )
    assert (0, 1, 3, 0.75) in expected
    assert_rows_equal(pairs, expected)
    assert_rows_equal(
        members,
        [
            (n, len(sets[n]), canonical_id)
            for n, canonical_id in enumerate(canonical_ids)
        ],
    )


def test_large_near_duplicate_group_needs_few_verifications(spark, monkeypatch):
    verified_pairs = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        verified_pairs.extend(pairs.collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    groups = group_near_duplicates(
        documents(spark, [f"{generate_text(10, 60)} v{n}" for n in range(1000)])
    )
    assert_rows_equal(groups.groupBy("component_id").count(), [(0, 1000)])
    assert len(set(verified_pairs)) == len(verified_pairs) <= 2000


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    expected = [
        (2, first + " more"),
        (7, second),
        (None, third),
        (7, "same id"),
        (8, None),
        (9, ""),
    ]
    duplicates = [(5, first), (None, first), (7, second), (8, None)]
    docs = with_conflicting_columns(documents(spark, expected + duplicates))
    result = drop_near_duplicates(docs)
    rows = result.collect()
    assert result.columns == docs.columns and all(map(clashes_survive, rows))
    assert_rows_equal([(row.doc_id, row.text) for row in rows], expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, texts):
    assert_rows_equal(
        group_near_duplicates(documents(spark, texts)),
        [(n, 0, n) for n in range(len(texts))],
    )


def test_sample_documents_match_reference(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir)}
    assert_rows_equal(
        queries.ngram_jaccard_join(spark, sample_dir), reference_groups(texts)
    )
