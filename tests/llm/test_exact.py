"""Tests for exact deduplication, including hash collisions."""

import duckdb
import pytest
from pyspark.sql import functions as F

from matchyard.llm import plain_sql, queries
from matchyard.llm.exact import drop_exact_duplicates, group_exact_duplicates, sha256
from matchyard.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    with_conflicting_columns,
    write_documents,
)
from tests.support.compare import assert_rows_equal, get_physical_plan

ROWS = [
    (1, "ab"),
    (2, "ba"),
    (3, "ab"),
    (3, "ab"),
    (4, "Ab"),
    (6, None),
    (5, ""),
    (None, "alone"),
]


@pytest.mark.parametrize(
    "texts", [None, EDGE_CASE_TEXTS * 3, []], ids=["sample", "odd", "empty"]
)
def test_exact_dedup_matches_reference_sql(spark, sample_dir, tmp_path, texts):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts or [])]
    data_dir = sample_dir if texts is None else write_documents(tmp_path, rows)
    expected = duckdb.read_parquet(table_path(data_dir, "documents")).query(
        "documents", plain_sql.EXACT_DEDUP
    )
    result_df = queries.exact_dedup(spark, data_dir)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("digest", [sha256, F.length])
def test_groups_only_identical_texts_despite_hash_collisions(spark, digest):
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    expected = [
        (1, 3, 3, False),
        (2, 2, 1, True),
        (3, 3, 3, True),
        (3, 3, 3, False),
        (4, 4, 1, True),
        (5, 6, 2, False),
        (6, 6, 2, True),
        (None, None, 1, True),
    ]
    assert_rows_equal(
        group_exact_duplicates(docs_df, digest=digest).drop("digest"), expected
    )
    deduped_df = drop_exact_duplicates(docs_df, digest=digest)
    assert deduped_df.columns == docs_df.columns and all(
        map(clashes_survive, deduped_df.collect())
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), set(ROWS) - {(1, "ab"), (5, "")}
    )


def test_counts_duplicates_across_partitions_and_salts(spark):
    docs_df = spark.range(3000, numPartitions=9).selectExpr(
        "id AS doc_id", "'same' AS text"
    )
    groups_df = (
        group_exact_duplicates(docs_df, salts=4)
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert_rows_equal(groups_df, [(2999, 3000, True, 1), (2999, 3000, False, 2999)])
