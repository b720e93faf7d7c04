"""Global row numbering without sorting the whole table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchyard.runtime import checkpoint, create_local_df

BLOCK_COLUMN = "_block"
ROW_ID_COLUMN = "_place"

# Pages that end within this many rows use a top-k query instead of a full sort.
TOP_K_ROWS = 10_000


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for `columns` with nulls last, the warehouse convention."""
    return [F.asc_nulls_last(column) for column in columns]


def sort_into_blocks(
    df: DataFrame, order: Sequence[Column], num_blocks: int | None = None
) -> DataFrame:
    """Range-partition and sort `df` into consecutive blocks of similar size.

    `BLOCK_COLUMN` increases with the sort order. `ROW_ID_COLUMN` is consecutive within a block and
    jumps between blocks. Ties are distributed by input partition, so a large group of duplicates is
    also split. Range boundaries are sampled, so checkpoint the result before using it more than
    once.
    """
    with_partition_id = df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
    range_keys = [*order, F.col(BLOCK_COLUMN)]
    partitioned = with_partition_id.repartitionByRange(
        *([num_blocks, *range_keys] if num_blocks else range_keys)
    )
    return partitioned.sortWithinPartitions(*order).withColumns(
        {
            BLOCK_COLUMN: F.spark_partition_id(),
            ROW_ID_COLUMN: F.monotonically_increasing_id(),
        }
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column], output_column: str
) -> DataFrame:
    """Add `output_column`, the 1-based global row number in `order`."""
    blocks = checkpoint(sort_into_blocks(df, order))
    block_stats = sorted(
        blocks.groupBy(BLOCK_COLUMN).agg(F.count("*"), F.min(ROW_ID_COLUMN)).collect()
    )
    starts = accumulate((size for _, size, _ in block_stats), initial=1)
    offsets = [
        (block_id, start - min_row_id)
        for (block_id, _, min_row_id), start in zip(block_stats, starts)
    ]
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"{BLOCK_COLUMN} int, _shift bigint"
    )
    return blocks.join(F.broadcast(offsets_df), BLOCK_COLUMN).select(
        *df.columns, (F.col(ROW_ID_COLUMN) + F.col("_shift")).alias(output_column)
    )


def assign_chunks(df: DataFrame, order: Sequence[Column], chunk_size: int) -> DataFrame:
    """Split sorted rows into chunks of `chunk_size`, adding a 0-based `chunk_id` and `position` in it."""
    if chunk_size < 1:
        raise ValueError(f"a chunk needs at least one row, not {chunk_size}")
    return add_row_numbers(df, order, "_number").select(
        F.expr(f"(_number - 1) div {chunk_size}").alias("chunk_id"),
        ((F.col("_number") - 1) % chunk_size).cast("int").alias("position"),
        *df.columns,
    )


def get_page(
    df: DataFrame, order: Sequence[Column], page: int = 1, page_size: int = 50
) -> DataFrame:
    """Return one `page` of a total `order` with each row's global `position`. Both are 1-based."""
    if page < 1 or page_size < 1:
        raise ValueError(f"page and per_page count from 1, got {page} and {page_size}")
    page_end = page * page_size
    if page_end <= TOP_K_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered = df.orderBy(*order).limit(page_end).withColumn("position", row_number)
    else:
        numbered = add_row_numbers(df, order, "position")
    is_on_page = F.col("position").between(page_end - page_size + 1, page_end)
    return numbered.filter(is_on_page).select("position", *df.columns)
