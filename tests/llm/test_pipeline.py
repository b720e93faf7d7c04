"""Test that each corpus pipeline stage operates on the previous stage's output."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from matchyard.llm import queries
from matchyard.runtime import spool
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    read_rows,
    split_words,
    with_conflicting_columns,
    write_documents,
    write_table,
)
from tests.llm.test_jaccard import reference_groups


def write_unlabelled_documents(data_dir, rows):
    write_table(data_dir, "labels", {"doc_id": "int64", "quality": "int32"}, [])
    return write_documents(data_dir, rows)


def collect_stage_results(spark, data_dir, docs):
    results = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(spool(stage(spark, results[-1] if results else docs, data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    results = collect_stage_results(spark, sample_dir, queries.read(spark, sample_dir))
    filtered, cleaned, deduplicated, mixed, encoded = results

    retained_ids = {row.doc_id for row in filtered}
    labels = read_rows(sample_dir, "labels")
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in retained_ids) for row in labels
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < confusion_matrix[0, False] / 3

    doc_frequencies = Counter(
        line for row in cleaned for line in set(row.text.split("\n")) if line.strip()
    )
    assert max(doc_frequencies.values()) < 5
    assert all(
        row.n_chars == len(row.text) and row.doc_id in retained_ids for row in cleaned
    )

    texts = {row.doc_id: row.text for row in cleaned}
    canonical_ids = {component for *_, component in reference_groups(texts)}
    assert (
        sorted(row.doc_id for row in deduplicated)
        == sorted(canonical_ids)
        != sorted(texts)
    )

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    copies = Counter(row.doc_id for row in mixed)
    assert words_after == pytest.approx(words_before, rel=0.001)
    assert set(copies) < canonical_ids and 1 < max(copies.values()) <= 3

    library = SentencePieceProcessor(model_file=queries.piece_model_path())
    assert Counter(row.doc_id for row in encoded) == copies
    assert all(
        row.ids == library.encode(texts[row.doc_id]) and row.round_trips
        for row in encoded
    )


def test_edge_case_rows_and_conflicting_columns_pass_through(spark, tmp_path):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", None)
    ]
    data_dir = write_unlabelled_documents(tmp_path, rows + rows[:5])
    conflicting_exprs = [
        f"'mine' AS {name}"
        for name in ("score", "n_dropped", "size", "copies", "epoch")
    ]
    docs = with_conflicting_columns(queries.read(spark, data_dir)).selectExpr(
        "*", *conflicting_exprs
    )
    *_, mixed, encoded = collect_stage_results(spark, data_dir, docs)
    assert Counter((row.doc_id, row.text, row.source) for row in mixed) == Counter(rows)
    assert all(
        clashes_survive(row) and set(row[-len(conflicting_exprs) :]) == {"mine"}
        for row in mixed
    )
    assert len(encoded) == len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_unlabelled_documents(tmp_path, [])).collect()
        == []
    )
