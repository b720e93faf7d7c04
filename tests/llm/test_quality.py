"""Test word vectors, the neural network and classifier accuracy on held-out labels."""

import shutil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from matchyard.llm import queries
from matchyard.llm.network import fit_network, fit_temperature
from matchyard.llm.quality import fit_quality_model
from matchyard.llm.word_vectors import DIMENSIONS, learn_vectors, pool_word_vectors
from matchyard.runtime import create_local_df
from matchyard.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_table,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return sorted(queries.quality_scores(spark, sample_dir).collect())


def test_words_in_similar_contexts_get_similar_vectors(spark):
    docs = documents(
        spark, ["the cat sleeps", "the dog sleeps", "we pay taxes", "alone", None]
    )
    vectors = learn_vectors(docs, slots=4096)
    cat, dog, pay, alone = pool_word_vectors(
        pa.array(["cat", "dog", "pay", "alone"]), vectors
    )[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ pay) < 0.5 and not alone.any()
    assert (learn_vectors(docs.repartition(3), slots=4096) == vectors).all()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000])
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_held_out_accuracy_meets_threshold(sample_dir, sample_scores):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    assert len(sample_scores) == len(read_rows(sample_dir))
    for row in sample_scores:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out_rows = [
        row for row in sample_scores if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.92
    )


def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, sample_scores, tmp_path
):
    held_out_ids = {row.doc_id for row in sample_scores if row.held_out}
    labels = read_rows(sample_dir, "labels")
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ (row["doc_id"] in held_out_ids))
        for row in labels
    ]
    data_dir = write_table(
        tmp_path, "labels", {"doc_id": "int64", "quality": "int32"}, flipped_labels
    )
    shutil.copy(table_path(sample_dir, "documents"), data_dir)
    assert sorted(queries.quality_scores(spark, data_dir).collect()) == sample_scores


def test_handles_edge_case_texts_invalid_labels_and_conflicting_columns(spark):
    texts = [
        generate_text(n, 40) if n % 2 else "BUY!! NOW!! " * (10 + n) for n in range(60)
    ]
    texts += EDGE_CASE_TEXTS * 2
    labels = [(n, n % 2) for n in range(40)] * 2
    labels += [(None, 1), (41, None), (43, 7), (999, 0), (1, 0)]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (None, "no id")])
    ).selectExpr("*", "'old' Score")
    model = fit_quality_model(
        docs, create_local_df(spark, labels, LABEL_SCHEMA), max_examples=30
    )
    rows = model.score(docs).collect()
    scores = [row.score for row in rows]
    assert [score > 0.5 for score in scores[:60]] == [False, True] * 30
    assert all(0 <= score <= 1 for score in scores) and all(map(clashes_survive, rows))
    assert len(set(scores[60:63])) == 1
    assert (
        scores[60 : 60 + len(EDGE_CASE_TEXTS)] == scores[60 + len(EDGE_CASE_TEXTS) : -1]
    )


@pytest.mark.parametrize(
    "texts, labels, scores",
    [([], [], []), (["a"], [], [0.5]), (["a", ""], [(0, 1)], [2 / 3] * 2)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, texts, labels, scores):
    docs = documents(spark, texts)
    scored = fit_quality_model(
        docs, create_local_df(spark, labels, LABEL_SCHEMA)
    ).score(docs)
    assert [row.score for row in scored.collect()] == pytest.approx(scores)
