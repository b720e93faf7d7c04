"""Many-to-one joins, written so that Spark's skew join optimisation can split hot keys.

Adaptive query execution broadcasts the lookup side if its runtime size allows, and otherwise splits
a skewed shuffle partition into several tasks. Splitting applies only if both sides come directly
from a shuffle, which is not the case when the lookup side has just been grouped or deduplicated by
the join key, as ours nearly always are. Null-safe equality hashes the key differently, which
forces that shuffle on the lookup side. A lookup side produced by one of these joins on the same
key must be materialised first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchyard.runtime import spool_and_observe

# A bitmap block covers 4,096 rows in at most 1 KB. Above this many blocks, use a shuffle join.
MAX_BROADCAST_BLOCKS = 1 << 16


def _join(rows: DataFrame, other: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in on}
    condition = " AND ".join(
        f"`{key}` <=> `{other_key}`" for key, other_key in key_aliases.items()
    )
    joined = rows.join(other.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Add the non-key columns of `table` to `rows`. `table` must have at most one row per join key."""
    return _join(rows, table if nulls_match else table.dropna(subset=list(on)), on, how)


def semi_join(rows: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows with a null-safe key match in `keys_df`, which should be distinct."""
    return _join(rows, keys_df.select(*on), on, "left_semi")


def anti_join(rows: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows without a null-safe key match in `keys_df`, which should be distinct."""
    return _join(rows, keys_df.select(*on), on, "left_anti")


def split_by_keys(
    scan: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the `semi_join` and `anti_join` of a Parquet scan without shuffling its full rows.

    Only keys and row indexes are joined. Matches are joined back to the scan as a bitmap with one
    bit per row, which can still be broadcast when the keys themselves are far too large.
    """
    word_index = F.expr("_row div 64")
    block_index = F.expr("_row div 4096")
    bit_index = "int(_row % 64)"
    row_id_columns = {
        "_file": F.xxhash64("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    }
    indexed = scan.withColumns(row_id_columns)
    match_bitmaps = (
        semi_join(indexed, keys_df, on)
        .groupBy("_file", block_index.alias("_block"), word_index.alias("word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, {bit_index})) AS bits"))
        .groupBy("_file", "_block")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS _words"))
    )
    blocks, block_count = spool_and_observe(match_bitmaps, F.count("*"))
    if block_count <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    joined = indexed.withColumn("_block", block_index).join(
        blocks, ["_file", "_block"], "left"
    )
    is_match = F.getbit(
        F.try_element_at("_words", word_index), F.expr(bit_index)
    ).eqNullSafe(1)
    return joined.filter(is_match).select(scan.columns), joined.filter(
        ~is_match
    ).select(scan.columns)
