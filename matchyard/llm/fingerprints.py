"""Bottom-k sketches of word shingles (Broder, 1997), as column expressions.

A sketch is the sorted array of a text's `k` smallest distinct shingle hashes. Merging sketches
gives exactly the sketch of the union of their shingles. Estimates are exact for sketches with fewer
than `k` hashes, and otherwise have an error of about `1 / sqrt(k)`. Sketches that are merged or
compared must have the same `k`.

Each result depends only on its arguments, so duplicate rows, extra columns and empty tables need no
special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchyard.llm.columns import evaluate_once, split_words

SKETCH_SIZE = 128

# Sketch each text in chunks of this many shingles to avoid a large sort on long texts.
SHINGLES_PER_PART = 4096

_MAX_HASH = (1 << 63) - 1


def sketch(text: Column | str, k: int = SKETCH_SIZE, shingle_size: int = 5) -> Column:
    """Compute the bottom-k sketch of a text, ignoring differences in case and whitespace.

    A text with fewer than `shingle_size` words forms a single shingle. Null, empty and blank texts
    produce an empty sketch.
    """

    def sketch_tokens(tokens: Column) -> Column:
        last_start = F.greatest(F.size(tokens) - shingle_size, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            shingle_tokens = [
                F.get(tokens, start + offset) for offset in range(shingle_size)
            ]
            return F.shiftrightunsigned(F.xxhash64(*shingle_tokens), 1)

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + (SHINGLES_PER_PART - 1), last_start)
            )
            return merge(acc, F.transform(starts, hash_shingle), k)

        empty_sketch = F.array().cast("array<bigint>")
        merged_sketch = F.aggregate(
            F.sequence(F.lit(0), last_start, F.lit(SHINGLES_PER_PART)),
            empty_sketch,
            merge_chunk,
        )
        return F.when(F.size(tokens) > 0, merged_sketch).otherwise(empty_sketch)

    return evaluate_once(split_words(F.lower(text)), sketch_tokens)


def merge(left: Column | str, right: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the `sketch` column into one sketch per group of `keys`, such as per source.

    Regardless of group size, its hashes are distributed across all tasks, each of which emits at
    most `k`. Null keys form their own group, and a null sketch is treated as empty.
    """
    hashes = sketches.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    hash_rank = F.dense_rank().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = (
        hashes.distinct().withColumn("place", hash_rank).filter(F.col("place") <= k)
    )
    merged = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity. Two empty sketches have a similarity of 1."""
    shared_count, left_count, right_count = _count_sketch_overlap(left, right, k)
    return F.coalesce(
        F.try_divide(shared_count, left_count + right_count - shared_count), F.lit(1.0)
    )


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `reference`.

    Returns 1 if `query` is empty, and null if `reference` is so much larger that no `query` hash
    falls within its threshold.
    """
    shared_count, query_count, _ = _count_sketch_overlap(query, reference, k)
    return F.when(F.size(query) == 0, 1.0).otherwise(
        F.try_divide(shared_count, query_count)
    )


def estimate_distinct_shingles(hashes: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
    estimate = F.try_divide(F.lit((k - 1.0) * _MAX_HASH), _sketch_threshold(hashes, k))
    return F.when(F.size(hashes) < k, F.size(hashes).cast("double")).otherwise(estimate)


def to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def from_hex(hex_string: Column | str) -> Column:
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda x: F.conv(x, 16, 10).cast("bigint"))


def _sketch_threshold(hashes: Column | str, k: int) -> Column:
    """Return the threshold up to which a sketch contains every shingle hash of its text."""
    return F.coalesce(F.get(hashes, k - 1), F.lit(_MAX_HASH))


def _count_sketch_overlap(
    left: Column | str, right: Column | str, k: int
) -> tuple[Column, Column, Column]:
    """Count the shared, left and right hashes up to the lower of the two sketch thresholds."""
    threshold = F.least(_sketch_threshold(left, k), _sketch_threshold(right, k))

    def count_within_threshold(hashes: Column | str) -> Column:
        return evaluate_once(
            threshold,
            lambda max_hash: F.size(F.filter(hashes, lambda x: x <= max_hash)),
        )

    return (
        F.size(F.array_intersect(left, right)),
        count_within_threshold(left),
        count_within_threshold(right),
    )
