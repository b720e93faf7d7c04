"""Exact Jaccard similarity join on word shingles via prefix filtering (Xiao, Wang, Lin and Yu, 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
Sets are joined on prefix shingles, and each candidate must pass three filters, all of which assume
that the matched shingle is the first one the pair has in common:

- length: the set sizes must be close enough to reach the threshold;
- position: enough shingles must remain in both sets;
- suffix: the remaining shingles are hashed into buckets, and each bucket whose count parity differs
  between the two sets implies at least one shingle that they do not share.

Each remaining candidate pair is verified once on its full sets. Identical sets are deduplicated
before the join.

A document's set is its distinct shingles after ASCII lowercasing. A text shorter than one shingle
yields a single shingle of all its words; a null, empty or blank text has no shingles and matches
nothing. Shingles are compared by 64-bit hash. Only `doc_id` and `text` are used for matching, and
empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchyard.llm.batches import lengths_to_offsets, get_list_positions
from matchyard.llm.columns import document_key
from matchyard.llm.shingles import SHARD_BYTES, rank_shingles_by_frequency
from matchyard.operators.graph import connected_components
from matchyard.operators.joins import semi_join, anti_join, lookup_join
from matchyard.runtime import shuffle_partitions, spool

# Sets sharing a prefix shingle are split into blocks of about this size, each with its own join key.
SETS_PER_BLOCK = 256

# Number of 64-bit words in a suffix signature, which has one parity bit per hash bucket.
_PARITY_WORDS = 8
_SETS_PER_SLICE = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                f"need a threshold in (0, 1] and a word per shingle, not {self}"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so rounding cannot drop pairs exactly on it."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached_by(self, overlap_expr: str) -> str:
        """Return a SQL predicate testing if this overlap is enough for `a_size` and `b_size`."""
        numerator, denominator = self.fraction.as_integer_ratio()
        return f"({overlap_expr}) * {denominator + numerator} >= (a_size + b_size) * {numerator}"


class SimilarityJoinResult(NamedTuple):
    links: DataFrame
    """One row per matching pair of representatives: `doc_a`, `doc_b`, `shared` and `similarity`."""
    members: DataFrame
    """Each row's `doc_id`, `n_shingles` and `representative` (the lowest id with the same set)."""


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> SimilarityJoinResult:
    """Find all similar pairs of distinct sets. Large near-duplicate groups yield very many pairs."""
    ranked, sets = _build_distinct_sets(docs, similarity, shard_bytes)
    singleton_clusters = sets.selectExpr("set_id", "set_id AS cluster")
    edges = _find_cross_cluster_edges(sets, singleton_clusters, similarity)
    for side in "ab":
        doc_ids = sets.selectExpr(f"set_id AS {side}", f"first_key.doc_id AS {side}_id")
        edges = lookup_join(edges, doc_ids, [side])
    return SimilarityJoinResult(
        edges.selectExpr(
            "least(a_id, b_id) AS doc_a",
            "greatest(a_id, b_id) AS doc_b",
            "shared",
            "shared / (a_size + b_size - shared) AS similarity",
        ),
        _assign_representatives(ranked, sets).selectExpr(
            "key.doc_id", "size AS n_shingles", "first_key.doc_id AS representative"
        ),
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id).

    Duplicate rows are preserved. Rows with null ids are matched normally, and `component_id` is
    null only if every id in the connected component is null.
    """
    return _find_components(docs, similarity, shard_bytes).selectExpr(
        "key.doc_id", "size AS n_shingles", "first_key.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the lowest by id, with all its columns."""
    components = _find_components(docs, similarity, shard_bytes)
    representative_keys = components.filter("key = first_key").select("key").distinct()
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    representatives = keyed_docs.join(
        representative_keys, "key", "left_semi"
    ).withColumn("repeat", row_number)
    return representatives.filter("repeat = 1").select("row.*")


def _build_distinct_sets(
    docs: DataFrame, similarity: SimilarityConfig, shard_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return all documents and the distinct sets with enough non-unique shingles to match."""
    ranked = spool(
        rank_shingles_by_frequency(
            docs, similarity.shingle_words, similarity.fraction, shard_bytes
        )
    )
    sets = (
        ranked.filter("digest IS NOT NULL")
        .groupBy("digest", "size")
        .agg(
            _min_document_key("key"),
            F.max("typicality").alias("typicality"),
            F.any_value("shingles").alias("shingles"),
        )
    )
    return ranked, spool(sets.withColumn("set_id", F.monotonically_increasing_id()))


def _min_document_key(key: str) -> Column:
    """Aggregate to the minimum document key, ordering null ids last."""
    return F.expr(f"min_by({key}, struct({key}.doc_id IS NULL, {key})) AS first_key")


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, shard_bytes: int
) -> DataFrame:
    """Compute exact connected components without enumerating all pairs of near-duplicates.

    Each set is first compared with two likely matches, which merges most of a large near-duplicate
    group into one cluster. The full join then only considers cross-cluster pairs.
    """
    ranked, sets = _build_distinct_sets(docs, similarity, shard_bytes)
    seed_pairs = spool(_generate_seed_pairs(sets, similarity))
    singleton_clusters = sets.selectExpr(
        "set_id", "digest", "first_key", "set_id AS cluster"
    )
    clusters = spool(
        _merge_clusters(singleton_clusters, _verified(seed_pairs, sets, similarity))
    )

    edges = _find_cross_cluster_edges(
        sets, clusters.select("set_id", "cluster"), similarity, seed_pairs
    )
    components = spool(
        _merge_clusters(clusters, edges.selectExpr("a_cluster AS a", "b_cluster AS b"))
    )
    min_keys = components.groupBy("cluster").agg(_min_document_key("first_key"))
    return _assign_representatives(
        ranked, lookup_join(components.drop("first_key"), min_keys, ["cluster"])
    )


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by `edges(a, b)`."""
    components = connected_components(edges).selectExpr("node AS cluster", "component")
    joined = lookup_join(clusters, components, ["cluster"])
    return joined.withColumn("cluster", F.coalesce("component", "cluster")).drop(
        "component"
    )


def _assign_representatives(ranked: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each row's `key`, `size` and its set's `first_key`, defaulting to its own key."""
    singletons = ranked.filter("digest IS NULL").selectExpr(
        "key", "size", "key AS first_key"
    )
    candidates = ranked.filter("digest IS NOT NULL")
    assigned = lookup_join(candidates, sets.select("digest", "first_key"), ["digest"])
    return singletons.unionByName(assigned.select(*singletons.columns))


def _prefix_length(similarity: SimilarityConfig) -> str:
    """Return SQL for a set's prefix length, excluding its unique shingles, which sort first."""
    numerator, denominator = similarity.fraction.as_integer_ratio()
    return f"int(size(shingles) - (size * {numerator} + {denominator - 1}) div {denominator} + 1)"


def _explode_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per set and prefix `shingle`; `remaining` counts it and all later shingles."""
    set_cols = ["set_id", "size", "digest", "typicality"]
    return sets.selectExpr(
        *set_cols,
        "size(shingles) AS shared",
        f"posexplode(slice(shingles, 1, {_prefix_length(similarity)})) AS (place, shingle)",
    ).selectExpr(*set_cols, "shingle", "bigint(shared - place) AS remaining")


def _length_and_position_filter(similarity: SimilarityConfig) -> str:
    length_filter = similarity.reached_by("least(a_size, b_size)")
    position_filter = similarity.reached_by("least(a_remaining, b_remaining)")
    return f"{length_filter} AND {position_filter}"


def _suffix_filter(similarity: SimilarityConfig) -> str:
    mismatch_terms = " - ".join(
        f"bit_count(a_parity_{word} ^ b_parity_{word})" for word in range(_PARITY_WORDS)
    )
    return similarity.reached_by(
        f"(a_remaining + b_remaining - {mismatch_terms}) div 2"
    )


def _generate_seed_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with the most typical set and a random set that share a prefix shingle with it."""
    prefixes = _explode_prefixes(sets, similarity)
    pivot_fields = "set_id AS b, size AS b_size, remaining AS b_remaining"
    score_exprs = "typicality", "double(xxhash64(digest))"
    top_sets = F.array(
        *(
            F.expr(f"max(struct({score} AS merit, {pivot_fields}))")
            for score in score_exprs
        )
    )
    pivots = prefixes.groupBy("shingle").agg(
        top_sets.alias("bests"), F.count("*").alias("n")
    )
    candidates = lookup_join(
        _alias_join_side(prefixes, "a", "shingle"),
        pivots.filter("n > 1"),
        ["shingle"],
        "inner",
    )
    return (
        candidates.select("*", F.posexplode("bests").alias("kind", "best"))
        .select("*", "best.*")
        .filter(_length_and_position_filter(similarity))
        .groupBy("a", "kind")
        .agg(F.max("best")["b"].alias("b"))
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_cross_cluster_edges(
    sets: DataFrame,
    clusters: DataFrame,
    similarity: SimilarityConfig,
    checked_pairs: DataFrame | None = None,
) -> DataFrame:
    """Find all similar pairs of sets in different `clusters`, excluding `checked_pairs`.

    For each shingle, the sets in its largest cluster (`main`) appear on only one side of the join.
    """
    prefixes = _explode_prefixes(sets, similarity).select("shingle", "set_id")
    cross_cluster_shingles = spool(
        lookup_join(prefixes, clusters, ["set_id"])
        .groupBy("shingle", "cluster")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("max_by(cluster, count) AS main"),
            F.expr(f"ceil(sum(count) / {SETS_PER_BLOCK}) AS blocks"),
            F.expr("count(*) AS clusters"),
        )
        .filter("clusters > 1")
    )
    candidate_ids = (
        semi_join(prefixes, cross_cluster_shingles, ["shingle"])
        .select("set_id")
        .distinct()
    )
    sets = spool(sets.join(clusters.join(candidate_ids, "set_id"), "set_id"))
    entries = lookup_join(
        _explode_prefixes_with_signatures(sets, similarity),
        cross_cluster_shingles,
        ["shingle"],
        "inner",
    )

    num_partitions = shuffle_partitions(sets.sparkSession)
    join_keys = ["shingle", "block"]
    all_blocks = F.expr("explode(sequence(0, blocks - 1))")
    hashed_block = F.expr("pmod(xxhash64(set_id), blocks)")
    replicated = _alias_join_side(
        entries.filter("cluster != main").withColumn("block", all_blocks),
        "a",
        *join_keys,
    )
    salted = _alias_join_side(
        entries.withColumn("block", hashed_block), "b", *join_keys
    )
    candidates = (
        replicated.repartition(num_partitions, *join_keys)
        .join(salted.repartition(num_partitions, *join_keys), join_keys)
        .filter("a_cluster < b_cluster OR b_cluster = b_main")
        .filter(_length_and_position_filter(similarity))
        .filter(_suffix_filter(similarity))
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if checked_pairs is not None:
        candidates = anti_join(candidates, checked_pairs, ["a", "b"])
    return _verified(candidates, sets, similarity)


def _explode_prefixes_with_signatures(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Like `_explode_prefixes`, but add a suffix signature with one parity bit per hash bucket."""
    parity_cols = [f"parity_{word}" for word in range(_PARITY_WORDS)]
    output_cols = ["set_id", "cluster", "size", "shingle", "remaining", *parity_cols]

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SETS_PER_SLICE):
                *metadata, shingles, prefix_lengths = batch.slice(
                    start, _SETS_PER_SLICE
                ).columns
                set_indices, *suffix_arrays = _compute_suffix_signatures(
                    shingles, prefix_lengths.to_numpy()
                )
                exploded_metadata = [values.take(set_indices) for values in metadata]
                yield pa.record_batch(
                    [*exploded_metadata, *suffix_arrays], names=output_cols
                )

    projected = sets.selectExpr(
        *output_cols[:3], "shingles", f"{_prefix_length(similarity)} AS length"
    )
    return projected.mapInArrow(
        add_signatures, ", ".join(f"{name} bigint" for name in output_cols)
    )


def _compute_suffix_signatures(
    sets: pa.ListArray, prefix_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield arrays of each prefix shingle's set index, value, suffix length and parity words."""
    shingles = sets.flatten().to_numpy()
    offsets = lengths_to_offsets(sets.value_lengths().to_numpy())
    set_indices, positions = get_list_positions(prefix_lengths)
    starts = offsets[set_indices] + positions
    ends = offsets[set_indices + 1]
    yield from (set_indices, shingles[starts], ends - starts)
    words, bits = np.divmod((shingles >> 32) % (64 * _PARITY_WORDS), 64)
    for word in range(_PARITY_WORDS):
        cumulative_xor = np.bitwise_xor.accumulate(
            np.append(0, (words == word) << bits)
        )
        yield cumulative_xor[starts] ^ cumulative_xor[ends]


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `pairs(a, b)` that meet the threshold, with their intersection size as `shared`."""
    for side in "ab":
        pairs = lookup_join(pairs, _alias_join_side(sets, side), [side], "inner")
    overlap = F.size(F.array_intersect("a_shingles", "b_shingles")).cast("bigint")
    return pairs.withColumn("shared", overlap).filter(similarity.reached_by("shared"))


def _alias_join_side(rows: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Rename `set_id` to `side`, and prefix all other columns except `join_keys` with `side`."""
    aliases = {"set_id": side} | {key: key for key in join_keys}
    return rows.toDF(*(aliases.get(name, f"{side}_{name}") for name in rows.columns))
