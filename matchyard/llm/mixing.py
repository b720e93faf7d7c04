"""Mix sources to target weights, fitting each source's token budget as a subset-sum problem.

Each source is repeated for as many full epochs as its target allows. To fill the remainder, its
documents are counted by exact length, a bounded knapsack decides how many of each length to sample,
and a seeded hash order decides which ones. Only the per-length counts are collected in one task.

The sample reduces to one hash cutoff per source and length. Documents are joined to these cutoffs,
so their text is never part of the sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchyard.llm.columns import unpack_struct
from matchyard.operators.joins import lookup_join
from matchyard.operators.numbering import asc_nulls_last, add_row_numbers
from matchyard.runtime import shuffle_partitions, create_local_df, spool

# Tokens of each budget reserved for the knapsack. The rest is allocated proportionally across
# lengths, which keeps the DP table small and preserves the source's length distribution.
KNAPSACK_TOKENS = 1 << 16

_LENGTH_KEYS = ("source", "size")
_BUCKET_KEYS = (*_LENGTH_KEYS, "stretch")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add per-source `source_size` and `target`, and per-row `copies`, to `docs(source, size)`.

    `size` is a row's length in tokens. The token `budget`, which defaults to the corpus size, is
    allocated by `weights(source, weight)`. Each source is capped at `max_epochs` times its size,
    and the excess is redistributed to the others. Sampling among rows of equal length depends only
    on `seed` and `id_cols`.

    A null source is treated as a regular source, and sources without a positive weight get no
    tokens. A null size counts as 0, and zero-size rows are only included in full epochs. Duplicate
    rows and rows with null ids are counted individually. The added columns overwrite input columns
    of the same name. Empty input produces empty output.
    """
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_local_df(spark, weight_rows, "source string, weight double")

    hashed_docs = docs.select(
        F.struct("*").alias("row"),
        "source",
        F.expr("greatest(size, 0L) AS size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 2).alias("draw"),
    )
    # Bucket by hash range to avoid skew when most rows have the same length.
    bucket_width = (1 << 62) // shuffle_partitions(spark) + 1
    hashes = spool(
        hashed_docs.selectExpr(
            *_LENGTH_KEYS, "draw", f"draw div {bucket_width} AS stretch"
        )
    )
    bucket_counts = spool(hashes.groupBy(*_BUCKET_KEYS).count())
    length_counts = bucket_counts.groupBy(*_LENGTH_KEYS).agg(
        F.expr("sum(count) AS documents")
    )
    sources = bucket_counts.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size")
    )
    weighted = lookup_join(
        sources, weights.select("source", "weight"), ["source"], nulls_match=True
    )
    quotas = spool(
        _compute_quotas(
            length_counts, allocate_source_targets(weighted, budget, max_epochs), seed
        )
    )
    plan = spool(
        lookup_join(
            quotas,
            _compute_sampling_cutoffs(hashes, bucket_counts, quotas),
            _LENGTH_KEYS,
            nulls_match=True,
        )
    )

    new_cols = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "copies": F.expr("epochs + IF(chosen, 1, 0)"),
    }
    return _flag_extra_copies(hashed_docs, plan).select(
        *unpack_struct("row", docs.columns, new_cols)
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies with a 1-based `epoch`."""
    return mixed_docs.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(1, copies))")
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to sources sorted by code point, with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), asc_nulls_last("source"), "number"
    )
    weight_idx = ((F.col("number") - 1) % len(weights)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(map(float, weights))), weight_idx).alias("weight")
    )


def allocate_source_targets(
    sources: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute the token `target` of each of `sources(source, source_size, weight)` by water-filling.

    The level, in tokens per unit of weight, is raised until no more sources reach their cap.
    """
    sources = spool(sources.withColumn("weight", F.expr("greatest(weight, 0D)")))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        level = max(level, (budget - (capped_tokens or 0)) / uncapped_weight)
        prev_num_capped = num_capped
    return sources.select(
        "source", "source_size", F.least(cap, weight * level).alias("target")
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select, up to `counts`, to total `budget` tokens.

    `lengths` must be ascending. If there is no exact fit, use the closest total the knapsack can
    reach, preferring the lower one on a tie.
    """
    selected = np.zeros_like(counts)
    sample_fraction = max(budget - KNAPSACK_TOKENS, 0) / max(int(lengths @ counts), 1)
    carryover = 0.0
    for length_idx in np.flatnonzero(lengths)[::-1]:
        carryover += sample_fraction * lengths[length_idx] * counts[length_idx]
        selected[length_idx] = min(counts[length_idx], carryover // lengths[length_idx])
        carryover -= selected[length_idx] * lengths[length_idx]
    return selected + _solve_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve a bounded knapsack by binary splitting of each count into 0/1 items (1, 2, 4, ...)."""
    capacity = budget + min(budget, int(lengths.max(initial=0)))
    items = []
    for length_idx in np.flatnonzero(lengths):
        remaining = min(counts[length_idx], capacity // lengths[length_idx])
        quantity = 1
        while remaining > 0:
            items.append((length_idx, min(quantity, remaining)))
            remaining = remaining - quantity
            quantity = 2 * quantity

    reachable = np.arange(capacity + 1) == 0
    backpointers = np.zeros(capacity + 1, np.int32)
    for item_idx in np.random.default_rng(seed).permutation(len(items)):
        if reachable[budget]:
            break
        length_idx, quantity = items[item_idx]
        tokens = quantity * lengths[length_idx]
        new_sums = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_sums], backpointers[new_sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        length_idx, quantity = items[backpointers[total]]
        selected[length_idx] += quantity
        total -= quantity * lengths[length_idx]
    return selected


def _compute_quotas(
    length_counts: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the number of full `epochs` and `extra` document copies per source and size."""

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        target = source["target"][0].as_py()
        source_size = source["source_size"][0].as_py()
        epochs, remainder = divmod(round(target), max(source_size, 1))
        extra = fit_budget(
            source["size"].to_numpy(), source["documents"].to_numpy(), remainder, seed
        )
        with_epochs = source.append_column("epochs", pa.repeat(epochs, len(source)))
        return with_epochs.append_column("extra", pa.array(extra))

    with_targets = lookup_join(length_counts, targets, ["source"], nulls_match=True)
    schema = with_targets.selectExpr("*", "size AS epochs", "size AS extra").schema
    return with_targets.groupBy("source").applyInArrow(compute_source_quotas, schema)


def _compute_sampling_cutoffs(
    hashes: DataFrame, bucket_counts: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Find the highest sampled hash (`cutoff`) for each source and size with `extra` copies.

    If duplicate rows share that hash and only some are sampled, `tied` holds the number to sample.
    """
    preceding_count = (
        "sum(count) OVER (PARTITION BY source, size ORDER BY stretch) - count"
    )
    cutoff_buckets = (
        lookup_join(bucket_counts, quotas, _LENGTH_KEYS, nulls_match=True)
        .selectExpr(*_BUCKET_KEYS, "count", f"extra - ({preceding_count}) AS extra")
        .filter("extra BETWEEN 1 AND count")
        .drop("count")
    )
    preceding_count = (
        "sum(count) OVER (PARTITION BY source, size ORDER BY draw) - count"
    )
    return (
        lookup_join(hashes, cutoff_buckets, _BUCKET_KEYS, "inner", nulls_match=True)
        .groupBy(*_BUCKET_KEYS, "extra", "draw")
        .count()
        .withColumn("extra", F.expr(f"extra - ({preceding_count})"))
        .filter("extra BETWEEN 1 AND count")
        .selectExpr(*_LENGTH_KEYS, "draw AS cutoff", "nullif(extra, count) AS tied")
    )


def _flag_extra_copies(hashed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows to the sampling `plan` and flag those that get an extra copy as `chosen`."""
    passthrough_cols = ["row", "source_size", "target", "epochs"]
    untied_docs = (
        lookup_join(hashed_docs, plan, _LENGTH_KEYS, nulls_match=True)
        .filter("tied IS NULL OR draw != cutoff")
        .selectExpr(*passthrough_cols, "draw <= cutoff AS chosen")
    )
    tied_cutoffs = plan.filter("tied IS NOT NULL").withColumnRenamed("cutoff", "draw")
    row_number = F.row_number().over(Window.partitionBy(*_LENGTH_KEYS).orderBy("draw"))
    tied_docs = lookup_join(
        hashed_docs,
        spool(tied_cutoffs),
        [*_LENGTH_KEYS, "draw"],
        "inner",
        nulls_match=True,
    )
    return untied_docs.unionByName(
        tied_docs.select(
            *passthrough_cols, (row_number <= F.col("tied")).alias("chosen")
        )
    )
