"""Skew-tolerant running totals, lag/lead and forward fill per key.

A window function sends all rows of a key to one task. That is the cheapest plan for ordinary
keys but fails for a hot key that holds a large share of the table. A `Timeline` counts the rows per
key first. Ordinary keys use plain windows, which share one shuffle. Hot keys are range-partitioned
into blocks; each block is windowed separately, and the state carried over from other blocks is
computed from a few rows per block and broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchyard.operators.joins import semi_join, anti_join, lookup_join
from matchyard.operators.numbering import (
    BLOCK_COLUMN,
    ROW_ID_COLUMN,
    asc_nulls_last,
    sort_into_blocks,
)
from matchyard.operators.reshape import union_all
from matchyard.runtime import checkpoint, shuffle_partitions, create_local_df

HOT_KEY_SETTING = "spark.matchyard.hotKeyRows"
HOT_KEY_ROWS = 100_000
BLOCKS_PER_TASK = 4

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _window_spec_sql(
    keys: Sequence[str], order: Sequence[str], direction: str = "ASC NULLS LAST"
) -> str:
    partition_by = ", ".join(f"`{key}`" for key in keys)
    return f"PARTITION BY {partition_by} ORDER BY {', '.join(f'`{c}` {direction}' for c in order)}"


def _with_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and sorted in ascending order, nulls last.

    Methods take SQL expressions and return a new timeline.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Timeline:
        """Build a timeline from `df`, which is read more than once and should be materialised.

        The number of hot keys is capped at the number of shuffle partitions, since no more keys than
        that can exceed the average partition size. `preprocess` may filter or enrich each key's rows
        before sorting. It runs after the keys are counted, so it processes each row only once.
        """
        spark = df.sparkSession
        threshold = int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
        num_partitions = shuffle_partitions(spark)
        key_counts = df.groupBy(*keys).count()
        top_keys = (
            key_counts.filter(f"count > {threshold}")
            .orderBy(F.desc("count"))
            .take(num_partitions)
        )
        if not top_keys:
            return cls(keys, order, preprocess(df), None)
        hot_keys = F.broadcast(create_local_df(spark, top_keys, key_counts.schema))
        hot_rows = preprocess(semi_join(df, hot_keys, keys))
        hot_df = sort_into_blocks(
            hot_rows, asc_nulls_last(*keys, *order), num_partitions * BLOCKS_PER_TASK
        )
        return cls(keys, order, preprocess(anti_join(df, hot_keys, keys)), hot_df)

    def rows(self) -> DataFrame:
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(BLOCK_COLUMN, ROW_ID_COLUMN))

    def aggregate(
        self, group_by: Sequence[str | Column], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by `group_by`, which must include the keys. Ordinary keys need no extra shuffle."""
        dfs = [self.ordinary] if self.hot is None else [self.ordinary, self.hot]
        return union_all(df.groupBy(*group_by).agg(*aggregates) for df in dfs)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply `transform` to filter rows, or to add or drop columns other than key and sort columns."""
        hot_df = None if self.hot is None else transform(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot_df)

    def running_totals(self, **exprs: str) -> Timeline:
        """Add the cumulative sum of each named, non-null expression, including the current row."""

        def window_exprs(window: str) -> dict[str, str]:
            return {
                name: f"sum({expr}) OVER ({window} {_CUMULATIVE_FRAME})"
                for name, expr in exprs.items()
            }

        def apply_across_blocks(hot_df: DataFrame) -> DataFrame:
            preceding_totals = [
                F.expr(
                    f"sum(sum({expr})) OVER ({self._over_blocks} {_PRECEDING_FRAME}) AS _before_{name}"
                )
                for name, expr in exprs.items()
            ]
            totals = {
                name: f"{total} + coalesce(_before_{name}, 0)"
                for name, total in window_exprs(self._in_block).items()
            }
            return _join_carry_over(
                hot_df,
                hot_df.groupBy(*self._block).agg(*preceding_totals),
                self._block,
                totals,
            )

        return self._extend(window_exprs, apply_across_blocks)

    def last_known(self, name: str, expr: str) -> Timeline:
        """Forward-fill `expr` into column `name`: its last non-null value at or before each row."""

        def window_exprs(window: str) -> dict[str, str]:
            return {
                name: f"last({expr}) IGNORE NULLS OVER ({window} {_CUMULATIVE_FRAME})"
            }

        def apply_across_blocks(hot_df: DataFrame) -> DataFrame:
            last_in_block = f"max_by({expr}, IF({expr} IS NULL, NULL, {ROW_ID_COLUMN}))"
            preceding_value = f"last({last_in_block}) IGNORE NULLS OVER ({self._over_blocks} {_PRECEDING_FRAME}) AS _earlier"
            carry_over = hot_df.groupBy(*self._block).agg(F.expr(preceding_value))
            filled = f"coalesce({window_exprs(self._in_block)[name]}, _earlier)"
            return _join_carry_over(hot_df, carry_over, self._block, {name: filled})

        return self._extend(window_exprs, apply_across_blocks)

    def lag(self, name: str, expr: str, offset: int = 1) -> Timeline:
        """Add column `name` with the value of `expr` from `offset` rows earlier (later if negative)."""
        return self._shift(
            name, expr, offset, lambda window: f"lag({expr}, {offset}) OVER ({window})"
        )

    def _shift(
        self, name: str, expr: str, offset: int, lag_sql: Callable[[str], str]
    ) -> Timeline:
        def window_exprs(window: str) -> dict[str, str]:
            return {name: lag_sql(window)}

        def apply_across_blocks(hot_df: DataFrame) -> DataFrame:
            # When a lag crosses blocks, both rows are within `offset` rows of a block boundary.
            values = hot_df.selectExpr(*self._block, ROW_ID_COLUMN, f"{expr} AS _value")
            boundary_rows = union_all(
                values.withColumn(
                    "_rank", F.expr(f"row_number() OVER ({boundary_window})")
                )
                .filter(f"_rank <= {abs(offset)}")
                .drop("_rank")
                for boundary_window in (
                    self._in_block,
                    _window_spec_sql(self._block, [ROW_ID_COLUMN], "DESC"),
                )
            ).dropDuplicates([ROW_ID_COLUMN])
            boundary_lag = f"lag(_value, {offset}) OVER ({_window_spec_sql(self.keys, [ROW_ID_COLUMN])}) AS _reached"
            crosses_boundary = (
                f"lag({ROW_ID_COLUMN}, {offset}) OVER ({self._in_block}) IS NULL"
            )
            shifted = f"IF({crosses_boundary}, _reached, {window_exprs(self._in_block)[name]})"
            return _join_carry_over(
                hot_df,
                boundary_rows.selectExpr(ROW_ID_COLUMN, boundary_lag),
                [ROW_ID_COLUMN],
                {name: shifted},
            )

        return self._extend(window_exprs, apply_across_blocks)

    def number_runs(self, name: str, columns: Sequence[str]) -> Timeline:
        """Add `name`, a 1-based run number that increments when `columns` differ from the previous row."""
        is_run_start = F.expr(f"int({_is_run_start_sql(columns)})")
        flagged = self._with_previous(columns).map(
            lambda df: df.withColumn(name, is_run_start).drop("previous")
        )
        return flagged.running_totals(**{name: name})

    def run_starts(self, name: str, columns: Sequence[str]) -> Timeline:
        """Return the first row of each run (see `number_runs`), with the `previous` run's `columns`."""
        starts = self._with_previous(columns).map(
            lambda df: df.filter(_is_run_start_sql(columns))
        )
        return starts.running_totals(**{name: "1"})

    def _with_previous(self, columns: Sequence[str]) -> Timeline:
        # Lagging the struct itself would build it before the shuffle and double the row width.
        def lag_sql(window: str) -> str:
            lagged = ", ".join(
                f"lag(`{name}`) OVER ({window}) AS `{name}`" for name in columns
            )
            return f"IF(lag(true) OVER ({window}), struct({lagged}), NULL)"

        return self._shift("previous", _struct_sql(columns), 1, lag_sql)

    @property
    def _block(self) -> list[str]:
        return [*self.keys, BLOCK_COLUMN]

    @property
    def _in_block(self) -> str:
        return _window_spec_sql(self._block, [ROW_ID_COLUMN])

    @property
    def _over_blocks(self) -> str:
        return _window_spec_sql(self.keys, [BLOCK_COLUMN])

    def _extend(
        self,
        window_exprs: Callable[[str], dict[str, str]],
        apply_across_blocks: Callable[[DataFrame], DataFrame],
    ) -> Timeline:
        ordinary_df = _with_columns(
            self.ordinary, window_exprs(_window_spec_sql(self.keys, self.order))
        )
        hot_df = None if self.hot is None else apply_across_blocks(checkpoint(self.hot))
        return replace(self, ordinary=ordinary_df, hot=hot_df)


def _join_carry_over(
    hot_df: DataFrame,
    carry_over: DataFrame,
    on: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add `columns`, which may reference `carry_over` (a few rows per block, so safe to broadcast)."""
    joined = _with_columns(
        lookup_join(hot_df, F.broadcast(carry_over), on, nulls_match=True), columns
    )
    return joined.drop(*(column for column in carry_over.columns if column not in on))


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'`{column}`' for column in columns)})"


def _is_run_start_sql(columns: Sequence[str]) -> str:
    return f"NOT previous <=> {_struct_sql(columns)}"


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the latest `history` row with the same key and a timestamp at or before `at`.

    `order` sorts the history, nulls last, and starts with its timestamp column. The inputs are unioned
    into one timeline rather than joined, so cost scales with the sum of their sizes, not the product.
    """
    timestamp_column, *tie_breakers = order
    versions = history.dropna(subset=[*keys, timestamp_column]).selectExpr(
        *keys,
        f"`{timestamp_column}` AS _at",
        "false AS _asks",
        *[f"`{column}` AS `_by_{column}`" for column in tie_breakers],
        f"{_struct_sql(columns)} AS _version",
    )
    left_df = df.selectExpr("*", f"`{at}` AS _at", "true AS _asks")
    merged_order = ["_at", "_asks", *(f"_by_{column}" for column in tie_breakers)]
    merged = Timeline.of(union_all([left_df, versions]), keys, merged_order)
    filled_df = merged.last_known("_version", "_version").rows().filter("_asks")
    version_columns = [
        f"IF(_at IS NULL, NULL, _version.`{name}`) AS `{name}`" for name in columns
    ]
    return filled_df.selectExpr(*df.columns, *version_columns)
