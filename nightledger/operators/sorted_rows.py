"""Distributed window functions for groups of any size, up to a whole table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightledger.runtime import materialize

_PARTITION_COLUMN = "_slice"


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows range-partitioned by a single sort order (ascending, nulls first).

    A standard window sends each group to a single task. Here the window runs within each partition,
    and a broadcast join supplies the small carry-over values from other partitions. ``within``
    lists the window's grouping columns and must be a prefix of the sort order.
    """

    _sliced: DataFrame
    _rows: DataFrame
    _order: tuple[str, ...]
    _one_slice: bool

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str]) -> RangePartitionedRows:
        # The partition id is the last sort key, so long runs of ties can also be split. Range
        # boundaries are sampled, so materialize the result to keep them stable across reads.
        repartitioned_df = df.repartitionByRange(*order_by, F.spark_partition_id())
        materialized_df = materialize(
            repartitioned_df.withColumn(_PARTITION_COLUMN, F.spark_partition_id())
        )
        return cls(
            materialized_df,
            materialized_df,
            tuple(order_by),
            materialized_df.where(F.col(_PARTITION_COLUMN) > 0).isEmpty(),
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_PARTITION_COLUMN)

    def where(self, condition: Column) -> RangePartitionedRows:
        """Filter rows by ``condition``; subsequent windows see only the matching rows."""
        filtered_df = self._rows.where(condition)
        return replace(self, _sliced=filtered_df, _rows=filtered_df)

    def with_sum_before(
        self, output_col: str, weight: Column, within: Sequence[str] = ()
    ) -> RangePartitionedRows:
        """Add the sum of ``weight`` over the group's preceding rows, or 0 for its first row."""

        def sum_preceding(value: Column, window: WindowSpec) -> Column:
            return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

        local = sum_preceding(weight, self._window(within))
        return self._with(
            output_col, within, local, F.sum(weight), sum_preceding, _add_null_safe
        )

    def with_group_sum(
        self, output_col: str, weight: Column, within: Sequence[str] = ()
    ) -> RangePartitionedRows:
        """Add the sum of ``weight`` over the whole group."""

        def sum_all(value: Column, window: WindowSpec) -> Column:
            frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.sum(value).over(frame)

        def sum_other_partitions(value: Column, window: WindowSpec) -> Column:
            remainder = sum_all(value, window) - value
            return F.when(remainder != 0, remainder)

        local = sum_all(weight, self._window(within))
        return self._with(
            output_col,
            within,
            local,
            F.sum(weight),
            sum_other_partitions,
            _add_null_safe,
        )

    def with_previous(
        self, output_col: str, columns: Sequence[str], within: Sequence[str]
    ) -> RangePartitionedRows:
        """Add a struct of the previous row's ``columns``; null for the group's first row."""
        return self._with_neighbour(output_col, columns, within, F.lag, F.max_by)

    def with_next(
        self, output_col: str, columns: Sequence[str], within: Sequence[str]
    ) -> RangePartitionedRows:
        """Add a struct of the next row's ``columns``; null for the group's last row."""
        return self._with_neighbour(output_col, columns, within, F.lead, F.min_by)

    def _with_neighbour(
        self,
        output_col: str,
        columns: Sequence[str],
        within: Sequence[str],
        offset_fn: Callable[[Column], Column],
        boundary_fn: Callable[[Column, Column], Column],
    ) -> RangePartitionedRows:
        def apply_offset(value: Column, window: WindowSpec) -> Column:
            return offset_fn(value).over(window)

        record = F.struct(*columns)
        local = apply_offset(record, self._window(within))
        boundary_record = boundary_fn(record, F.struct(*self._order))
        return self._with(
            output_col, within, local, boundary_record, apply_offset, F.coalesce
        )

    def _window(self, within: Sequence[str]) -> WindowSpec:
        if tuple(within) != self._order[: len(within)]:
            raise ValueError(
                f"{list(within)} is no prefix of the order {list(self._order)}"
            )
        return Window.partitionBy(_PARTITION_COLUMN, *within).orderBy(*self._order)

    def _with(
        self,
        output_col: str,
        within: Sequence[str],
        local: Column,
        partition_agg: Column,
        carry_fn: Callable[[Column, WindowSpec], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> RangePartitionedRows:
        """Combine each partition's ``local`` result with ``carry_fn`` over ``partition_agg``."""
        if self._one_slice:
            return replace(
                self,
                _rows=self._rows.withColumn(output_col, combine_fn(local, F.lit(None))),
            )

        group_key = F.struct(F.lit(0).alias("_all"), *within).alias("_group")
        carry_window = Window.partitionBy("_group").orderBy(_PARTITION_COLUMN)
        # Only groups that span partitions have a carry, so there are at most two rows per partition.
        carries_df = (
            self._sliced.groupBy(group_key, _PARTITION_COLUMN)
            .agg(partition_agg.alias("_summary"))
            .select(
                "_group",
                _PARTITION_COLUMN,
                carry_fn(F.col("_summary"), carry_window).alias("_carry"),
            )
            .where(F.col("_carry").isNotNull())
        )
        combined_df = (
            self._rows.select("*", local.alias(output_col), group_key)
            .join(F.broadcast(carries_df), ["_group", _PARTITION_COLUMN], "left")
            .withColumn(output_col, combine_fn(F.col(output_col), F.col("_carry")))
        )
        return replace(self, _rows=combined_df.drop("_group", "_carry"))


def _add_null_safe(local: Column, carried: Column) -> Column:
    return F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0))
