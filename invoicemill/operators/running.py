"""Skew-tolerant running aggregates over ordered groups.

A window function sorts a whole group in one task. Here, groups too large for that are range
partitioned. Each partition computes its own window and merges in an offset aggregated from the
preceding partitions. This supports ranks, cumulative sums, lag lookups and as-of joins.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from invoicemill.functions import ColumnOrName
from invoicemill.operators.skew import HotKeys
from invoicemill.session import checkpoint, get_shuffle_partitions


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be merged across partitions."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return zeroifnull(left) + zeroifnull(right)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over the group's preceding rows; 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def count_before() -> RunningAggregate:
    """Count the group's preceding rows."""
    return sum_before(lit(1))


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Take the maximum non-null value over the group's preceding rows."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Take the minimum non-null value over the group's preceding rows."""
    return RunningAggregate(value, F.min, least)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum `value` over the whole group."""
    return RunningAggregate(value, F.sum, _null_safe_add, whole_group=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str] | HotKeys,
    order: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates grouped by `keys` and sorted by `order`. Empty `keys` means one group.

    Passing column names as `keys` costs an extra scan of `rows` to detect hot keys. If `rows` is
    expensive to compute, checkpoint it or pass `HotKeys` computed from its source.
    """
    if not keys:
        return _aggregate_in_range_partitions(rows, [], order, columns)
    hot_keys = keys if isinstance(keys, HotKeys) else HotKeys.find(rows, keys)
    keys, is_hot = hot_keys.keys, hot_keys.is_hot
    if is_hot is None:
        return _aggregate_in_single_window(rows, keys, order, columns)
    non_skewed_df = _aggregate_in_single_window(
        rows.filter(~is_hot), keys, order, columns
    )
    return non_skewed_df.unionByName(
        _aggregate_in_range_partitions(rows.filter(is_hot), keys, order, columns)
    )


def _aggregate_in_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    null_offset = lit(None)
    return rows.withColumns(
        {
            name: agg.merge(null_offset, agg.over(agg.value, window))
            for name, agg in columns.items()
        }
    )


def _aggregate_in_range_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    group_key = struct(*keys) if keys else lit(0)
    # Use the source partition ID as a tiebreaker for rows with equal sort keys.
    tagged_df = rows.withColumns({"_group": group_key, "_slice": spark_partition_id()})
    if keys:
        ranges_df = tagged_df.repartitionByRange(
            num_partitions, "_group", *order, "_slice"
        )
    else:
        # Unlike a hot group, a whole table may be small, so let Spark coalesce its partitions.
        ranges_df = tagged_df.repartitionByRange(*order, "_slice")
    # Checkpoint to keep the range boundaries stable, since Spark computes them by sampling.
    partitioned_df = checkpoint(ranges_df.withColumn("_slice", spark_partition_id()))
    # One row per partition and group: at most the number of shuffle partitions plus hot keys.
    offset_window = Window.partitionBy("_group").orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in columns.items()))
        .withColumns(
            {name: agg.over(name, offset_window) for name, agg in columns.items()}
        )
    )
    local_window = Window.partitionBy("_group", "_slice").orderBy(*order)
    merged_cols = {
        name: agg.merge(col(name), agg.over(agg.value, local_window))
        for name, agg in columns.items()
        if not agg.whole_group
    }
    return (
        partitioned_df.repartitionById(num_partitions, "_slice")
        .join(broadcast(offsets_df), ["_group", "_slice"])
        .withColumns(merged_cols)
        .drop("_group", "_slice")
    )
