"""Intersections and similarity joins for sets stored as one row per `owner` and `member`.

Sets are never collected into arrays, so they can be of any size.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import semi_join, lookup_join
from matchyard.operators.timeline import Timeline
from matchyard.runtime import shuffle_partitions, spool

# Groups of identical sets are salted into parts of about this size, each with its own join key.
COPIES_PER_PART = 100

# Likewise, sets that share a prefix member are joined in salted blocks of this size.
OWNERS_PER_BLOCK = 100


def join_common_members(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each row of `pairs(small, large, ...)` once per `member` common to both sets.

    The cost per pair is proportional to the size of the `small` set.
    """
    small_members = pairs.join(sets.selectExpr("owner AS small", "member"), "small")
    return semi_join(
        small_members, sets.selectExpr("owner AS large", "member"), ["large", "member"]
    )


def find_similar_sets(
    sets: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all set pairs with Jaccard `similarity` of at least `threshold`, and their `shared` count.

    `sets` must have no duplicate rows. The search is exact. Identical sets are deduplicated before
    the search, and the results are then expanded to their duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    sets = spool(sets)
    owners = spool(_group_identical_sets(sets, min_size))
    representatives = owners.filter("owner = original")
    similar_pairs = _find_similar_pairs(
        spool(
            _rank_members_by_frequency(sets, representatives.select("owner", "size"))
        ),
        threshold,
    )
    self_pairs = representatives.filter("copies > 1").selectExpr(
        "owner AS small", "owner AS large", "size AS shared", "1D AS similarity"
    )
    return _expand_to_duplicate_sets(similar_pairs.unionByName(self_pairs), owners)


def _group_identical_sets(sets: DataFrame, min_size: int) -> DataFrame:
    """Return each set's `size`, its duplicate group's size (`copies`) and lowest owner (`original`)."""
    fingerprints = sets.groupBy("owner").agg(
        F.expr("count(*) AS size"),
        F.expr("bit_xor(xxhash64(1, member)) AS hash_1"),
        F.expr("bit_xor(xxhash64(2, member)) AS hash_2"),
    )
    fingerprint_columns = ["size", "hash_1", "hash_2"]
    eligible_sets = fingerprints.filter(f"size >= {min_size}")
    groups = eligible_sets.groupBy(*fingerprint_columns).agg(
        F.expr("min(owner) AS original"), F.expr("count(*) AS copies")
    )
    return lookup_join(eligible_sets, groups, fingerprint_columns, "inner").drop(
        "hash_1", "hash_2"
    )


def _rank_members_by_frequency(sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Rank members of the sets in `sizes` rarest first, adding the suffix length as `remaining`."""
    frequencies = sets.groupBy("member").agg(F.expr("count(*) AS popularity"))

    def add_size_and_frequency(df: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(df, sizes, ["owner"], "inner"), frequencies, ["member"], "inner"
        )

    timeline = Timeline.of(
        sets, ["owner"], ["popularity", "member"], add_size_and_frequency
    )
    numbered = timeline.running_totals(place="1").rows()
    return numbered.selectExpr(
        "owner", "member", "size", "size - place + 1 AS remaining"
    )


def _find_similar_pairs(ranked: DataFrame, threshold: float) -> DataFrame:
    """Apply prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008), then verify the overlap.

    With members sorted by ascending frequency, two similar sets must share a member in their prefixes.
    Frequent members sort last and rarely generate candidate pairs.
    """
    # Use integer arithmetic so that pairs exactly on the threshold are kept.
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
    )

    def meets_threshold_sql(overlap: str) -> str:
        return f"{overlap} * {denominator + numerator} >= (small_size + large_size) * {numerator}"

    small = ranked.filter(
        f"remaining * {denominator + numerator} >= size * {2 * numerator}"
    ).selectExpr(
        "member", "owner AS small", "size AS small_size", "remaining AS small_remaining"
    )
    large = ranked.filter(
        f"remaining * {denominator} >= size * {numerator}"
    ).selectExpr(
        "member", "owner AS large", "size AS large_size", "remaining AS large_remaining"
    )
    pair_columns = ["small", "large", "small_size", "large_size"]
    candidates = (
        _join_by_member(small, large)
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(meets_threshold_sql("least(small_remaining, large_remaining)"))
        .select(*pair_columns)
        .distinct()
    )
    overlaps = (
        join_common_members(candidates, ranked)
        .groupBy(*pair_columns)
        .agg(F.expr("count(*) AS shared"))
    )
    return overlaps.filter(meets_threshold_sql("shared")).selectExpr(
        "small",
        "large",
        "shared",
        "shared / (small_size + large_size - shared) AS similarity",
    )


def _join_by_member(small: DataFrame, large: DataFrame) -> DataFrame:
    """Join on `member`, salting each member's `large` owners into blocks spread across tasks.

    This avoids skew when there are few distinct members, so that even the rarest one is frequent.
    """
    num_partitions = shuffle_partitions(small.sparkSession)
    join_keys = ["member", "block"]
    block_counts = large.groupBy("member").agg(
        F.expr(f"ceil(count(*) / {OWNERS_PER_BLOCK}) AS blocks")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = lookup_join(df, block_counts, ["member"], "inner")
        return (
            joined.withColumn("block", F.expr(salt_expr))
            .drop("blocks")
            .repartition(num_partitions, *join_keys)
        )

    replicated = add_salt(small, "explode(sequence(0, blocks - 1))")
    return replicated.join(add_salt(large, "pmod(xxhash64(large), blocks)"), join_keys)


def _expand_to_duplicate_sets(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs to all duplicate sets, repartitioning because Spark cannot predict the fan-out."""
    num_parts_sql = f"ceil(copies / {COPIES_PER_PART})"
    left_owners = owners.selectExpr("original AS small", "owner AS a")
    right_owners = owners.selectExpr(
        "original AS large",
        "owner AS b",
        f"pmod(xxhash64(owner), {num_parts_sql}) AS part",
    )
    return (
        pairs.join(right_owners.select("large", "part").distinct(), "large")
        .join(left_owners, "small")
        .repartition(shuffle_partitions(pairs.sparkSession), "large", "part")
        .join(right_owners, ["large", "part"])
        .filter("small != large OR a < b")
        .selectExpr(
            "least(a, b) AS owner_a",
            "greatest(a, b) AS owner_b",
            "shared",
            "similarity",
        )
    )
