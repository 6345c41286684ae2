"""Skew-aware window functions that avoid processing a hot key in a single task.

See :mod:`cataloom.plans.skew` for the ``like`` parameter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from cataloom.plans.skew import find_hot_keys, skew_join, split_by_hot_keys
from cataloom.plans.staging import stage

_SLICE_COLUMN = "_slice"


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the named group-level aggregates to every row. Null keys also form groups.

    Regular keys use a window. Rows with hot keys are partially aggregated within each task to
    avoid shuffling them, and the small result is joined back.
    """
    regular_df, hot_df = split_by_hot_keys(df, keys, like)
    window = Window.partitionBy(*keys)
    windowed_df = regular_df.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    if hot_df is None:
        return windowed_df
    # Wrap the keys in a struct to make the join null-safe.
    hot_df = hot_df.withColumn("_group", struct(*keys))
    totals_df = hot_df.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return windowed_df.unionByName(
        skew_join(hot_df, stage(totals_df), "_group").drop("_group")
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered within each group.

    Without hot keys, each method uses a single standard window. Otherwise the table is first
    range-partitioned on (keys, order) into evenly sized slices. Windows then run per slice, and the
    carry-over from a group's earlier slices is computed from one summary row per group and slice.
    """

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: str | Sequence[str],
        order: Sequence[Column | str],
        like: DataFrame | None = None,
    ) -> OrderedGroups:
        """Create ordered groups from ``df``, range-partitioning it if any key is hot."""
        keys = [by] if isinstance(by, str) else list(by)
        if find_hot_keys(df, keys, like) is None:
            return cls(df, keys, order)
        # Use the source partition id as a tiebreaker so exact duplicates can span slices.
        tagged_df = df.withColumn(_SLICE_COLUMN, spark_partition_id())
        sliced_df = tagged_df.repartitionByRange(*keys, *order, _SLICE_COLUMN)
        # Range boundaries are sampled; staging keeps them consistent across later passes.
        return cls(
            stage(sliced_df.withColumn(_SLICE_COLUMN, spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all added columns, excluding the internal slice column."""
        return self.table.drop(_SLICE_COLUMN)

    def with_running_total(self, name: str, amount: Column) -> OrderedGroups:
        """Add the cumulative sum of ``amount`` within each group, including the current row."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.table.withColumn(name, F.sum(amount).over(running_window))
        if self._sliced:
            preceding_window = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            df = self._with_carry(
                df, F.sum(amount), F.sum("_summary").over(preceding_window)
            )
            df = df.withColumn(name, col(name) + coalesce("_carry", lit(0)))
        return replace(self, table=df.drop("_carry"))

    def with_previous(self, name: str, column: str) -> OrderedGroups:
        """Add the previous row's value (lag) of a non-null ``column``; null for a group's first row.

        The order must be plain column names, ascending, and tied rows must be equal in ``column``.
        """
        df = self.table.withColumn(name, lag(column).over(self._within_slice()))
        if self._sliced:
            last_value = max_by(column, struct(*self.order))
            df = self._with_carry(
                df, last_value, lag("_summary").over(self._across_slices())
            )
            df = df.withColumn(name, coalesce(name, "_carry"))
        return replace(self, table=df.drop("_carry"))

    @property
    def _sliced(self) -> bool:
        return _SLICE_COLUMN in self.table.columns

    def _within_slice(self) -> WindowSpec:
        partition_columns = [*self.keys, _SLICE_COLUMN] if self._sliced else self.keys
        return Window.partitionBy(*partition_columns).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)

    def _with_carry(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        carry_df = (
            self.table.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(summary_expr.alias("_summary"))
            .select(*self.keys, _SLICE_COLUMN, carry_expr.alias("_carry"))
            .where("_carry IS NOT NULL")
        )
        # Only a slice's first group can continue from an earlier slice, so the broadcast has at
        # most one row per partition.
        return df.join(broadcast(carry_df), [*self.keys, _SLICE_COLUMN], "left")
