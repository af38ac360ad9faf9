"""Window functions over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from homestage.functions.columns import ColumnOrName, as_column
from homestage.operators.joins import null_safe_join
from homestage.runtime import checkpoint, stored

HOT_GROUP_SETTING = "spark.homestage.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

_SLICE = "_slice"
_CARRIED = "_carried"


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, for computing lags and running aggregates.

    A window processes each group in a single task, so hot groups are first range-partitioned into slices.
    Windows run within each slice, and one summary row per slice propagates their state to later slices.
    Without hot groups the plan is an ordinary window.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Count the rows per group, reading only the key columns, and range-partition the hot groups."""
        max_group_rows = int(
            df.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
        )
        hot_group_sizes = (
            df.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .where(col("_rows") > max_group_rows)
        )
        if hot_group_sizes.isEmpty():
            return cls(df, tuple(keys), tuple(order), sliced=False)

        # Materialize the hot keys as a table so Spark knows their size and broadcasts them only if they are small.
        hot_keys = stored(hot_group_sizes.drop("_rows"), "hot-groups")
        # The input is read three times below: to sample the hot groups, to slice them, and to select the other groups.
        df = checkpoint(df)
        range_partitioned = null_safe_join(
            df, hot_keys, keys, "left_semi"
        ).repartitionByRange(*keys, *order)
        # Range bounds come from a sample, so checkpoint the slice ids to keep them stable.
        slices = checkpoint(range_partitioned.withColumn(_SLICE, spark_partition_id()))
        unsliced = null_safe_join(df, hot_keys, keys, "left_anti")
        return cls(
            unsliced.unionByName(slices, allowMissingColumns=True),
            tuple(keys),
            tuple(order),
            True,
        )

    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, frame=self.frame.where(condition))

    def with_previous(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of the previous row's ``columns``, or null for a group's first row."""
        return self._scan(
            name,
            struct(*columns),
            over=lambda column, window: lag(column).over(window),
            summary=lambda column: max_by(column, struct(*self.order)),
            combine=coalesce,
        )

    def with_sum_before(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
        return self._scan(
            name,
            as_column(value),
            over=lambda column, window: coalesce(
                F.sum(column).over(_preceding_rows(window)), lit(0)
            ),
            summary=F.sum,
            combine=lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
        )

    def with_max_before(self, name: str, value: ColumnOrName) -> OrderedGroups:
        """Add the maximum ``value`` over the group's preceding rows, or null for the first row."""
        return self._scan(
            name,
            as_column(value),
            over=lambda column, window: F.max(column).over(_preceding_rows(window)),
            summary=F.max,
            combine=greatest,
        )

    def with_total(self, name: str, aggregate: Column) -> OrderedGroups:
        """Add ``aggregate``, computed over the whole group, to each of its rows."""
        local_result = aggregate.over(
            self._window().rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        if not self.sliced:
            return replace(self, frame=self.frame.withColumn(name, local_result))
        totals = self._hot_rows().groupBy(*self.keys).agg(aggregate.alias(_CARRIED))
        return self._with_carried(
            name, totals, self.keys, coalesce(_CARRIED, local_result)
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([_SLICE] if self.sliced else [])
        ).orderBy(*self.order)

    def _hot_rows(self) -> DataFrame:
        return self.frame.where(col(_SLICE).isNotNull())

    def _scan(
        self,
        name: str,
        value: Column,
        over: Callable[[Column, WindowSpec], Column],
        summary: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Apply ``over`` within each slice and across the slice summaries, then combine the two results."""
        local_result = over(value, self._window())
        if not self.sliced:
            return replace(self, frame=self.frame.withColumn(name, local_result))
        summaries = (
            self._hot_rows()
            .groupBy(*self.keys, _SLICE)
            .agg(summary(value).alias(_CARRIED))
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carried_state = summaries.withColumn(
            _CARRIED, over(col(_CARRIED), cross_slice_window)
        )
        return self._with_carried(
            name,
            carried_state,
            [*self.keys, _SLICE],
            combine(local_result, col(_CARRIED)),
        )

    def _with_carried(
        self,
        name: str,
        carried_state: DataFrame,
        join_keys: Sequence[str],
        value: Column,
    ) -> OrderedGroups:
        joined = null_safe_join(
            self.frame, stored(carried_state, "slice-summaries"), join_keys, "left"
        )
        return replace(self, frame=joined.withColumn(name, value).drop(_CARRIED))
