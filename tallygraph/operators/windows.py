"""Skew-tolerant window functions and ordered processing per key.

A window function sends all rows of a key to one task, so a plain window is used only for keys of normal size.
Rows of hot keys are range-partitioned into blocks, each block is processed independently, and only one
summary per block is propagated across block boundaries.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lit,
    max_by,
    min_by,
    struct,
)

from tallygraph.functions.scalars import named
from tallygraph.operators.keyed import Keys, key_list, lookup
from tallygraph.operators.ordering import Order, in_blocks
from tallygraph.session import HOT_KEY_ROWS, LEG_LENGTH
from tallygraph.workspace import MaterializedTable, materialize, measure


@dataclass(frozen=True, eq=False)
class _WindowColumns:
    """The output columns of ``apply_window_functions``. Each one's input is stored in a column prefixed with ``_in_``."""

    before: Mapping[str, Column]
    after: Mapping[str, Column]
    running: Mapping[str, Column]

    @property
    def names(self) -> list[str]:
        return [*self.before, *self.after, *self.running]

    @property
    def inputs(self) -> dict[str, Column]:
        return {
            f"_in_{name}": column
            for name, column in {**self.before, **self.after, **self.running}.items()
        }

    def over(
        self, window: WindowSpec, sum_until: int = Window.currentRow
    ) -> dict[str, Column]:
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, sum_until)
        return (
            {
                name: expr(f"lag(`_in_{name}`) IGNORE NULLS").over(window)
                for name in self.before
            }
            | {
                name: expr(f"lead(`_in_{name}`) IGNORE NULLS").over(window)
                for name in self.after
            }
            | {
                name: F.sum(f"_in_{name}").over(cumulative_window)
                for name in self.running
            }
        )


def apply_window_functions(
    rows: DataFrame,
    keys: Keys,
    order: Order,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
    running: Mapping[str, Column] | None = None,
    hot_keys: MaterializedTable | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply window functions per key, or over the whole table if there are no keys. ``order`` must have no ties.

    Each mapping defines new columns. ``before`` gives the previous non-null value within the key (lag), ``after``
    the next one (lead), and ``running`` the cumulative sum of non-null integers including the current row.
    ``rows`` is scanned multiple times. Passing ``hot_keys`` from ``find_hot_keys`` reduces this to one scan,
    or two if any key is hot.

    ``then`` is applied to the results for normal and hot keys separately. Rows of normal keys are still partitioned
    by key at that point, so grouping them needs no extra shuffle.
    """
    keys = key_list(keys)
    window_cols = _WindowColumns(before or {}, after or {}, running or {})
    if not keys:
        return then(_apply_windows_in_blocks(rows, keys, order, window_cols))
    normal_df, hot_df, _ = _split_hot_keys(
        rows, keys, HOT_KEY_ROWS.read(rows.sparkSession), hot_keys
    )
    window = Window.partitionBy(keys).orderBy(*order)
    result_df = then(
        normal_df.withColumns(window_cols.inputs).select(
            *rows.columns, *named(window_cols.over(window))
        )
    )
    if hot_df is None:
        return result_df
    # Range partitioning reads its input twice, the first time to sample the block boundaries.
    return result_df.unionByName(
        then(
            _apply_windows_in_blocks(
                materialize(hot_df) if hot_keys else hot_df, keys, order, window_cols
            )
        )
    )


def find_hot_keys(key_counts: DataFrame, limit: int | None = None) -> MaterializedTable:
    """Return the keys with too many rows for one task. ``key_counts`` contains each key and its row ``count``."""
    limit = HOT_KEY_ROWS.read(key_counts.sparkSession) if limit is None else limit
    return measure(key_counts.filter(col("count") > limit), largest=F.max("count"))


def legs(
    rows: DataFrame, keys: Keys, order: Order, length: int | None = None
) -> Iterator[DataFrame]:
    """Yield all rows in ordered batches of at most ``length`` rows per key.

    Sequential processing can consume one batch at a time, which bounds the number of rows it holds per key.
    Only keys that span multiple batches are sorted. ``rows`` is scanned more than once.
    """
    keys = key_list(keys)
    length = length or LEG_LENGTH.read(rows.sparkSession)
    single_batch_df, multi_batch_df, max_key_rows = _split_hot_keys(rows, keys, length)
    if multi_batch_df is None:
        yield single_batch_df
        return
    numbered_df = materialize(
        _apply_windows_in_blocks(
            multi_batch_df, keys, order, _WindowColumns({}, {}, {"_place": lit(1)})
        )
    )
    for i in range(math.ceil(max_key_rows / length)):
        batch_df = numbered_df.filter(
            col("_place").between(i * length + 1, (i + 1) * length)
        ).select(rows.columns)
        yield batch_df if i else batch_df.unionByName(single_batch_df)


def _split_hot_keys(
    rows: DataFrame, keys: list[str], limit: int, large: MaterializedTable | None = None
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows of keys with at most ``limit`` rows, the hot-key rows (or None), and the largest hot key's size."""
    large = large or find_hot_keys(rows.groupBy(keys).count(), limit)
    if not large.count:
        return rows, None, 0
    normal_df = lookup(rows, large.rows, keys, "left_anti", nulls_match=True)
    return (
        normal_df,
        lookup(rows, large.rows, keys, "left_semi", nulls_match=True),
        large.metrics["largest"],
    )


def _apply_windows_in_blocks(
    rows: DataFrame, keys: list[str], order: Order, window_cols: _WindowColumns
) -> DataFrame:
    blocks_df = in_blocks(rows.withColumns(window_cols.inputs), [*keys, *order])
    block_window = Window.partitionBy("_block", *keys).orderBy("_index")
    block_results = measure(
        blocks_df.withColumns(window_cols.over(block_window)),
        last_block=F.max("_block"),
    )
    result_df = block_results.rows
    if block_results.metrics["last_block"]:
        result_df = lookup(
            result_df,
            _carried(result_df, keys, window_cols),
            ["_block", *keys],
            "left",
            nulls_match=True,
        )
        result_df = result_df.withColumns(
            {
                name: coalesce(name, f"_carried.{name}")
                for name in [*window_cols.before, *window_cols.after]
            }
            | {
                name: col(name) + coalesce(f"_carried.{name}", lit(0))
                for name in window_cols.running
            }
        )
    return result_df.select(*rows.columns, *window_cols.names)


def _carried(
    block_results_df: DataFrame, keys: list[str], window_cols: _WindowColumns
) -> DataFrame:
    """Compute carry-over values from other blocks for each block's first and last key (at most two rows per block)."""
    backward_carry = {
        f"_in_{name}": coalesce(f"_in_{name}", name) for name in window_cols.after
    }
    forward_carry = {
        f"_in_{name}": coalesce(f"_in_{name}", name) for name in window_cols.before
    }
    forward_carry |= {f"_in_{name}": col(name) for name in window_cols.running}
    summaries_df = materialize(
        block_results_df.groupBy("_block").agg(
            min_by(struct("_block", *keys, *named(backward_carry)), "_index").alias(
                "first"
            ),
            max_by(struct("_block", *keys, *named(forward_carry)), "_index").alias(
                "last"
            ),
        )
    )
    boundaries_df = (
        summaries_df.select("first.*")
        .unionByName(summaries_df.select("last.*"), allowMissingColumns=True)
        .groupBy("_block", *keys)
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in [*backward_carry, *forward_carry]
            )
        )
    )
    carry_values = window_cols.over(
        Window.partitionBy(keys).orderBy("_block"), sum_until=-1
    )
    return boundaries_df.select(
        "_block", *keys, struct(*named(carry_values)).alias("_carried")
    )
