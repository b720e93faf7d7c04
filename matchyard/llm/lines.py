"""Line deduplication: drop lines whose template recurs across documents.

Drain builds its tree incrementally, so its output depends on line order. Here each line is first
routed to its leaf as a hash. For leaves with enough lines to hold a recurring template, the distinct
lines are partitioned into bounded-size shards for template extraction. The result is independent of
input order.

Each leaf is split into blocks according to its size, so no leaf has to fit in a single task. Shards
count tokens locally and only exchange counts for leaves that span multiple shards.

A line with many variants varies at most token positions, so its variants get many different
templates. A second pass, in `variants`, therefore reassigns lines with rare templates to a similar
template.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchyard.llm.batches import map_texts, plan_shards_and_tasks
from matchyard.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    document_key,
    unpack_struct,
)
from matchyard.llm.template_tree import TemplateTree
from matchyard.llm.variants import LINE_KEYS, TEMPLATE_KEYS, reassign_rare_templates
from matchyard.operators.joins import semi_join, lookup_join
from matchyard.runtime import spool

SHARD_BYTES = 4 << 20

# Blocks are hash-partitioned, so using several per shard reduces skew in shard sizes.
_BLOCKS_PER_SHARD = 8
_ROW_BYTES = 32


def find_recurring_templates(
    docs: DataFrame,
    min_documents: int = 5,
    tree: TemplateTree = TemplateTree(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each `template` in at least `min_documents` documents, with its `documents` count."""
    keyed_docs = _with_document_key(docs.select("doc_id", "text"))
    lines = _assign_line_templates(
        keyed_docs, min_documents, tree, shard_bytes, F.col("template")
    )
    doc_counts = lines.groupBy("template").agg(
        F.count_distinct("key").alias("documents")
    )
    return doc_counts.filter(F.col("documents") >= min_documents)


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove lines from `text` whose template appears in at least `min_documents` documents.

    With `keep_first`, the document with the lowest id keeps these lines, so heavily duplicated text
    is not lost entirely. Every row is returned with `n_lines` and `n_dropped`, which overwrite input
    columns of the same name. Text is split on line feeds, and retained lines are unchanged.

    Blank lines are always kept. Null text stays null and has zero lines. A line repeated within a
    document counts once. Duplicate rows also count once and all get the same result. Null ids sort
    first. Empty input produces empty output.
    """
    keyed_docs = _with_document_key(docs)
    lines = _assign_line_templates(
        keyed_docs, min_documents, tree, shard_bytes, F.xxhash64("template")
    )
    recurring = _count_documents_per_template(lines).filter(
        F.col("documents") >= min_documents
    )
    lines_to_drop = lookup_join(lines, recurring, TEMPLATE_KEYS, "inner")
    if keep_first:
        lines_to_drop = lines_to_drop.filter("key != first_key")

    def drop_marked_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "marks"
        )
        return F.array_join(
            F.transform(retained_indices, lambda idx: all_lines[idx]), "\n"
        )

    is_unchanged = F.col("marks").isNull()
    new_cols = {
        "text": F.when(is_unchanged, F.col("row.text")).otherwise(
            evaluate_once(_split_lines(), drop_marked_lines)
        ),
        "n_lines": F.coalesce(F.array_size(_split_lines()), F.lit(0)).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size("marks"), F.lit(0)).cast("bigint"),
    }
    marked_docs = _join_line_marks(keyed_docs, lines_to_drop, F.col("number"), "left")
    return marked_docs.select(*unpack_struct("row", docs.columns, new_cols))


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def _split_lines() -> Column:
    return F.split("row.text", "\n")


def _join_line_marks(
    keyed_docs: DataFrame, lines: DataFrame, mark: Column, how: str
) -> DataFrame:
    """Collect `mark` from `lines` into a `marks` array per document and join it to `keyed_docs`."""
    marks = lines.groupBy("key").agg(F.collect_list(mark).alias("marks"))
    return keyed_docs.join(marks, "key", how)


def _count_documents_per_template(lines: DataFrame) -> DataFrame:
    """Return each template's distinct document count (`documents`) and lowest key (`first_key`)."""
    by_template = lines.select(*TEMPLATE_KEYS, "key").distinct().groupBy(*TEMPLATE_KEYS)
    return by_template.agg(
        F.count("*").alias("documents"), F.min("key").alias("first_key")
    )


def _assign_line_templates(
    keyed_docs: DataFrame,
    min_documents: int,
    tree: TemplateTree,
    shard_bytes: int,
    template_expr: Column,
) -> DataFrame:
    """Assign a `template` to each line (`key`, `number`) in a leaf with enough lines to recur.

    Templates are stored and returned as `template_expr`; a hash is often sufficient.
    """
    routed = spool(_route_lines_to_leaves(keyed_docs, tree))
    frequent_leaves = (
        routed.groupBy("leaf").count().filter(F.col("count") >= min_documents)
    )
    candidates = spool(semi_join(routed, frequent_leaves, ["leaf"]))
    distinct_lines = spool(candidates.dropDuplicates(LINE_KEYS))

    total_bytes = distinct_lines.agg(F.sum("bytes")).first()[0] or 1
    num_shards, num_tasks = plan_shards_and_tasks(
        keyed_docs.sparkSession, total_bytes, shard_bytes
    )
    sharded = _shard_distinct_lines(
        keyed_docs,
        distinct_lines,
        num_shards,
        ceil(total_bytes / num_shards / _BLOCKS_PER_SHARD),
    )
    templated = spool(
        _extract_templates(sharded, tree, num_tasks).withColumn(
            "template", template_expr
        )
    )

    def join_occurrences(line_templates: DataFrame) -> DataFrame:
        return lookup_join(
            candidates,
            line_templates.select(*LINE_KEYS, "template"),
            LINE_KEYS,
            "inner",
        )

    # A line without probes is not similar to any other line, so it cannot share a template.
    comparable = templated.filter("masked IS NOT NULL")
    doc_counts = _count_documents_per_template(join_occurrences(comparable)).drop(
        "first_key"
    )
    reassigned = reassign_rare_templates(
        spool(lookup_join(comparable, doc_counts, TEMPLATE_KEYS)), min_documents
    )
    joined = lookup_join(templated, reassigned, LINE_KEYS)
    return join_occurrences(
        joined.withColumn("template", F.coalesce("adopted", "template"))
    )


def _route_lines_to_leaves(keyed_docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each non-blank line's `leaf`, `line_hash` and estimated size in a shard (`bytes`)."""
    lines = (
        keyed_docs.select("key", F.posexplode(_split_lines()).alias("number", "text"))
        .filter(F.col("text").rlike(WORD_PATTERN))
        .withColumn("line_hash", F.xxhash64("text"))
        .withColumn("bytes", F.octet_length("text") + _ROW_BYTES)
    )
    passthrough_cols = lines.drop("text").columns
    return map_texts(
        lines, lambda texts: [tree.parse(texts).leaves], "leaf bigint", passthrough_cols
    )


def _shard_distinct_lines(
    keyed_docs: DataFrame, distinct_lines: DataFrame, num_shards: int, block_bytes: int
) -> DataFrame:
    """Return each distinct line's `text` and `shard`; `shared` flags leaves that may span shards."""
    block_counts = distinct_lines.groupBy("leaf").agg(
        F.ceil(F.sum("bytes") / block_bytes).alias("blocks")
    )
    assignments = lookup_join(
        distinct_lines, block_counts, ["leaf"], "inner"
    ).selectExpr(
        "*",
        f"int(pmod(xxhash64(leaf, pmod(line_hash, blocks)), {num_shards})) AS shard",
        "blocks > 1 AS shared",
    )

    def attach_line_text(all_lines: Column) -> Column:
        return F.transform(
            "marks",
            lambda mark: mark.withField(
                "text", F.make_valid_utf8(all_lines[mark.number])
            ),
        )

    marked_docs = _join_line_marks(
        keyed_docs,
        assignments,
        F.struct("number", "line_hash", "shard", "shared"),
        "inner",
    )
    return marked_docs.select(
        F.inline(evaluate_once(_split_lines(), attach_line_text))
    ).drop("number")


def _extract_templates(
    sharded: DataFrame, tree: TemplateTree, num_tasks: int
) -> DataFrame:
    """Extract templates from distinct lines. A field's `support` is its frequency within its leaf."""

    def count_shared_fields(shard: pa.Table) -> pa.Table:
        parsed = tree.parse(shard["text"].filter(shard["shared"]).combine_chunks())
        fields, counts = np.unique(parsed.fields, return_counts=True)
        shard_ids = pa.repeat(shard["shard"][0], len(fields))
        return pa.table({"holder": shard_ids, "field": fields, "count": counts})

    def extract_shard_templates(shard: pa.Table, global_support: pa.Table) -> pa.Table:
        parsed = tree.parse(shard["text"].combine_chunks())
        fields, inverse, support = np.unique(
            parsed.fields, return_inverse=True, return_counts=True
        )
        support[np.searchsorted(fields, global_support["field"].to_numpy())] = (
            global_support["support"].to_numpy()
        )
        templates = tree.templates(parsed, support[inverse])
        line_cols = {
            "leaf": parsed.leaves,
            "line_hash": shard["line_hash"],
            "template": templates,
        }
        return pa.table(line_cols | tree.profiles(parsed, support[inverse])._asdict())

    by_shard = sharded.repartitionById(num_tasks, "shard").groupBy("shard")
    global_support = (
        by_shard.applyInArrow(
            count_shared_fields, "holder int, field bigint, count bigint"
        )
        .withColumn("support", F.expr("sum(count) OVER (PARTITION BY field)"))
        .filter("support > count")
        .drop("count")
        .repartitionById(num_tasks, "holder")
    )
    return by_shard.cogroup(global_support.groupBy("holder")).applyInArrow(
        extract_shard_templates,
        "leaf bigint, line_hash bigint, template string, "
        "masked string, leeway bigint, support bigint, probes array<bigint>",
    )
