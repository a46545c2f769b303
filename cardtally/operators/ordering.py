"""Row numbers, running aggregates and lag/lead over groups of any size.

A window function sorts an entire group in one task. This module instead splits the rows into
range-partitioned blocks, processes each block independently, and uses one summary row per block to carry
the result over to the next. Only those summaries are ever coalesced into one partition or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from cardtally.scratch import checkpoint

_BLOCK_COL = "_block"
_BOUNDARY_COL = "_edge"


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global row numbers from 1 by ``order_by``. The result is sorted both across and within partitions."""
    # Use the source partition ID as a tiebreaker, so that large runs of identical rows are spread across tasks.
    tagged_df = df.withColumn("_origin", spark_partition_id())
    sorted_df = (
        tagged_df.repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )
    indexed_df, offsets_df = _compute_positions_and_offsets(
        sorted_df, spark_partition_id(), []
    )
    return indexed_df.join(broadcast(offsets_df), _BLOCK_COL).select(
        expr("_place + _shift").alias(output_col), *df.columns
    )


def number_rows_in_stored_order(
    df: DataFrame, block_id: Column, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1, by ``block_id`` and then by physical order, without a shuffle.

    The rows of a block must be contiguous within one partition, like those of a file split.
    """
    indexed_df, offsets_df = _compute_positions_and_offsets(df, block_id, keys)
    return indexed_df.join(offsets_df, [*keys, _BLOCK_COL]).select(
        expr("_place + _shift").alias(output_col), *df.columns
    )


def _compute_positions_and_offsets(
    df: DataFrame, block_id: Column, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their positions, and the per-block offsets that convert positions to row numbers."""
    indexed_df = checkpoint(
        df.withColumns({_BLOCK_COL: block_id, "_place": monotonically_increasing_id()})
    )
    stats_df = indexed_df.groupBy(*keys, _BLOCK_COL).agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    last_row_number = F.sum("size").over(Window.partitionBy(*keys).orderBy(_BLOCK_COL))
    return indexed_df, stats_df.select(
        *keys, _BLOCK_COL, (last_row_number - col("last_place")).alias("_shift")
    )


@dataclass(frozen=True)
class GroupOrder:
    """Window operations grouped by ``keys`` (empty for one group) and sorted by ascending ``order``, with no ties allowed.

    Call ``cut`` once to prepare the rows. They may then be filtered and passed to the other methods.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add a block ID. Range bounds are sampled, so checkpoint to keep the IDs stable."""
        return checkpoint(
            df.repartitionByRange(*self.keys, *self.order).withColumn(
                _BLOCK_COL, spark_partition_id()
            )
        )

    def running_sums(self, blocks_df: DataFrame, **values: Column) -> DataFrame:
        """Add the running sums of non-null ``values`` within each group."""
        return self._running(
            blocks_df,
            values,
            F.sum,
            lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
        )

    def running_least(self, blocks_df: DataFrame, **values: Column) -> DataFrame:
        """Add the running minimums of ``values`` within each group, ignoring nulls."""
        return self._running(blocks_df, values, F.min, least)

    def previous(
        self, blocks_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for a group's first row. ``value`` must be non-null."""
        return self._neighbour(blocks_df, value, output_col, lag, max_by)

    def following(
        self, blocks_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for a group's last row. ``value`` must be non-null."""
        return self._neighbour(blocks_df, value, output_col, lead, min_by)

    @property
    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(_BLOCK_COL, *self.keys).orderBy(*self.order)

    def _running(
        self,
        blocks_df: DataFrame,
        values: dict[str, Column],
        agg_fn: Callable,
        combine_fn: Callable,
    ) -> DataFrame:
        partials_df = blocks_df.groupBy(_BLOCK_COL, *self.keys).agg(
            *(agg_fn(v).alias(name) for name, v in values.items())
        )
        # Only the last group in a block can continue into the next block.
        tails_df = (
            partials_df.groupBy(_BLOCK_COL)
            .agg(F.max(struct(*self.keys, *values)).alias("tail"))
            .coalesce(1)
        )
        carry_window = Window.partitionBy(*self.keys).orderBy(_BLOCK_COL)
        carry = struct(
            *self.keys,
            *(agg_fn(name).over(carry_window).alias(name) for name in values),
        )
        boundaries_df = tails_df.select(_BLOCK_COL, "tail.*").select(
            _BLOCK_COL, carry.alias(_BOUNDARY_COL)
        )

        running_window = self._within_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_df = blocks_df.withColumns(
            {name: agg_fn(value).over(running_window) for name, value in values.items()}
        )
        combined_cols = {
            name: combine_fn(col(name), self._from_edge(name)) for name in values
        }
        return (
            _with_adjacent_boundary(local_df, boundaries_df, lag)
            .withColumns(combined_cols)
            .drop(_BOUNDARY_COL)
        )

    def _neighbour(
        self,
        blocks_df: DataFrame,
        value: Column,
        output_col: str,
        offset_fn: Callable,
        boundary_fn: Callable,
    ) -> DataFrame:
        boundary = boundary_fn(
            struct(*self.keys, value.alias(output_col)), struct(*self.keys, *self.order)
        )
        boundaries_df = (
            blocks_df.groupBy(_BLOCK_COL).agg(boundary.alias(_BOUNDARY_COL)).coalesce(1)
        )
        local_df = blocks_df.withColumn(
            output_col, offset_fn(value).over(self._within_block)
        )
        filled = coalesce(output_col, self._from_edge(output_col))
        return (
            _with_adjacent_boundary(local_df, boundaries_df, offset_fn)
            .withColumn(output_col, filled)
            .drop(_BOUNDARY_COL)
        )

    def _from_edge(self, name: str) -> Column:
        same_group_sql = (
            " AND ".join(f"{_BOUNDARY_COL}.{key} <=> {key}" for key in self.keys)
            or "true"
        )
        return when(expr(same_group_sql), col(f"{_BOUNDARY_COL}.{name}"))


def _with_adjacent_boundary(
    blocks_df: DataFrame, boundaries_df: DataFrame, offset_fn: Callable
) -> DataFrame:
    adjacent_df = boundaries_df.select(
        _BLOCK_COL,
        offset_fn(_BOUNDARY_COL).over(Window.orderBy(_BLOCK_COL)).alias(_BOUNDARY_COL),
    )
    return blocks_df.join(broadcast(adjacent_df), _BLOCK_COL)
