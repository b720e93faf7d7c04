"""Exact deduplication using salted aggregation to handle skew.

Identical texts are aggregated in three stages: within each task, within each salted digest group,
and across salts. A text is therefore shuffled once per input task and reaches its final task once
per salt, regardless of how many duplicates it has. Every stage groups by both text and digest, so a
hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchyard.llm.columns import null_to_empty, unpack_struct
from matchyard.operators.joins import lookup_join
from matchyard.runtime import spool

DigestFunction = Callable[[Column], Column]

NUM_SALTS = 64


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def group_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Return `keep_id`, `group_size`, `kept` and `digest` for each row of `docs(doc_id, text)`.

    Among identical texts, the row with the largest `doc_id` is kept. Null text is treated as empty,
    and a null id sorts lowest. Duplicate rows are all counted and returned, but only one is marked
    as `kept`. Other columns are ignored, and empty input produces an empty result.
    """
    hashed_docs = _with_digest(docs, digest).drop("rest")
    canonical_docs = _winners(_with_digest(docs, digest), salts).drop("rest")
    groups = spool(canonical_docs.drop("text"))
    if groups.groupBy("digest").count().filter("count > 1").isEmpty():
        # There are no hash collisions, so join on the digest alone to avoid reshuffling the texts.
        group_members = lookup_join(hashed_docs, groups, ["digest"], nulls_match=True)
    else:
        group_members = lookup_join(
            hashed_docs, canonical_docs, ["digest", "text"], nulls_match=True
        )
    dedup_window = Window.partitionBy("doc_id", "digest", "keep_id").orderBy("digest")
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.row_number().over(dedup_window) == 1
    )
    return group_members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Return the rows that `group_exact_duplicates` keeps, with all their columns unchanged."""
    restored_cols = {
        "doc_id": F.col("keep_id"),
        "text": F.when(F.col("rest.text"), F.col("text")),
    }
    canonical_docs = _winners(_with_digest(docs, digest), salts)
    return canonical_docs.select(*unpack_struct("rest", docs.columns, restored_cols))


def _with_digest(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    """Add `digest` and wrap the row in the struct `rest`, where `text` becomes a not-null flag."""
    text = null_to_empty("text")
    payload = F.struct("*").withField("text", F.col("text").isNotNull()).alias("rest")
    return docs.select(
        "doc_id", digest(text).alias("digest"), text.alias("text"), payload
    )


def _winners(hashed_docs: DataFrame, salts: int) -> DataFrame:
    """Return one canonical row per distinct text.

    All rows in a task share a salt, so the partial phase of the first aggregation deduplicates them
    within the task.
    """

    def aggregate_duplicates(candidates: DataFrame, *keys: str) -> DataFrame:
        return candidates.groupBy(*keys).agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.max_by("rest", F.struct("keep_id")).alias("rest"),
        )

    salted_docs = hashed_docs.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1),
            "salt": F.spark_partition_id() % salts,
        }
    )
    return aggregate_duplicates(
        aggregate_duplicates(salted_docs, "digest", "salt", "text"), "digest", "text"
    )
