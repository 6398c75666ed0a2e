"""Scalable window functions for groups of any size, up to a whole table.

The sorted rows are split into slices of bounded size, and each slice is aggregated to one summary
row. A window over the summaries computes the state each slice needs from the others, such as the
running sum or the preceding row. That state is added to the slice as a seed row, so an ordinary
window within the slice gives the same result as a window over the whole group.

    with_window_columns(txns, ["wallet"], ["txn_time", "txn_id"], paid_so_far=running_sum("cash"))
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions import ColumnOrName, as_column
from tillwatch.session import checkpoint

LINES_PER_SLICE = 16_384

_SLICE = "_slice"
_INDEX = "_index"
_SIDE = "_side"
_BEFORE, _INSIDE, _AFTER = -1, 0, 1


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into three steps so that it can be evaluated per slice."""

    value: Column
    summarise: Callable[[str], Column]
    seed: Callable[[str, WindowSpec], Column]
    finish: Callable[[str, WindowSpec], Column]
    seed_side: int = _BEFORE


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> WindowFunction:
    """Return the cumulative sum of `value`, including the current row."""
    return WindowFunction(
        as_column(value),
        summarise=F.sum,
        seed=lambda name, window: F.sum(name).over(_preceding_frame(window)),
        finish=lambda name, window: F.sum(name).over(_cumulative_frame(window)),
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group as a bigint."""
    return running_sum(F.lit(1))


def group_sum(value: ColumnOrName) -> WindowFunction:
    """Return the sum of `value` over the whole group."""
    return WindowFunction(
        as_column(value),
        summarise=F.sum,
        seed=lambda name, window: F.sum(name).over(_whole(window)) - F.zeroifnull(name),
        finish=lambda name, window: F.sum(name).over(_whole(window)),
    )


def forward_fill(value: ColumnOrName) -> WindowFunction:
    """Return the last non-null `value` at or before the current row."""
    return WindowFunction(
        as_column(value),
        summarise=lambda name: F.max_by(name, F.when(F.isnotnull(name), F.col(_INDEX))),
        seed=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        finish=lambda name, window: F.last(name, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
    )


def lag(value: ColumnOrName) -> WindowFunction:
    """Return the previous row's `value`, or null for the first row of a group."""
    return WindowFunction(
        as_column(value),
        summarise=lambda name: F.max_by(name, _INDEX),
        seed=lambda name, window: F.lag(name).over(window),
        finish=lambda name, window: F.lag(name).over(window),
    )


def lead(value: ColumnOrName) -> WindowFunction:
    """Return the next row's `value`, or null for the last row of a group."""
    return WindowFunction(
        as_column(value),
        summarise=lambda name: F.min_by(name, _INDEX),
        seed=lambda name, window: F.lead(name).over(window),
        finish=lambda name, window: F.lead(name).over(window),
        seed_side=_AFTER,
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    /,
    **columns: WindowFunction,
) -> DataFrame:
    """Add window `columns`, partitioned by `keys` and sorted by `order`. No keys means one group.

    The slices are range partitions, so they are balanced regardless of skew, provided that `order`
    ends in a unique column. Spark samples the range boundaries; the checkpoint fixes them so that
    the summaries and any retried task see the same slices.
    """
    sliced = checkpoint(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _INDEX: F.monotonically_increasing_id()}
        )
    )
    seeded = _add_seed_rows(sliced, keys, columns)
    if (n_slices := sliced.rdd.getNumPartitions()) > 1:
        # One task per slice: hash partitioning could put several slices of a hot key in one task.
        seeded = seeded.repartitionById(n_slices, _SLICE)
    return _finalize_windows(seeded, keys, columns)


def with_window_columns_by_index(
    df: DataFrame,
    keys: Sequence[str],
    number: str,
    /,
    slice_by: ColumnOrName | None = None,
    **columns: WindowFunction,
) -> DataFrame:
    """Add window `columns` ordered by `number`, an integer unique per group, such as a line number.

    Slices are ranges of consecutive numbers, so unlike `with_window_columns` this needs no sampling
    or checkpoint. `slice_by` overrides the slice id and must be non-decreasing in row order.
    """
    if slice_by is None:
        slice_by = F.expr(f"`{number}` div {LINES_PER_SLICE}")
    sliced = df.withColumns({_SLICE: as_column(slice_by), _INDEX: F.col(number)})
    return _finalize_windows(_add_seed_rows(sliced, keys, columns), keys, columns)


def _add_seed_rows(
    sliced: DataFrame, keys: Sequence[str], columns: dict[str, WindowFunction]
) -> DataFrame:
    """Add each function's input column, and seed rows that summarize the group's other slices."""
    with_inputs = sliced.withColumns(
        {name: function.value for name, function in columns.items()}
    )
    across_slices = Window.partitionBy(*keys).orderBy(_SLICE)
    seed_sides = sorted({function.seed_side for function in columns.values()})
    masked_by_side = {
        name: F.expr(f"if({_SIDE} = {function.seed_side}, `{name}`, NULL)")
        for name, function in columns.items()
    }
    seeds = (
        with_inputs.groupBy(*keys, _SLICE)
        .agg(
            *(
                function.summarise(name).alias(name)
                for name, function in columns.items()
            )
        )
        .withColumns({name: f.seed(name, across_slices) for name, f in columns.items()})
        .withColumn(_SIDE, F.explode(F.lit(seed_sides)))
        .withColumns(masked_by_side)
        .filter(" OR ".join(f"`{name}` IS NOT NULL" for name in columns))
    )
    return with_inputs.withColumn(_SIDE, F.lit(_INSIDE)).unionByName(
        seeds, allowMissingColumns=True
    )


def _finalize_windows(
    seeded: DataFrame, keys: Sequence[str], columns: dict[str, WindowFunction]
) -> DataFrame:
    within_slice = Window.partitionBy(*keys, _SLICE).orderBy(_SIDE, _INDEX)
    results = {
        name: function.finish(name, within_slice) for name, function in columns.items()
    }
    return (
        seeded.withColumns(results)
        .filter(f"{_SIDE} = {_INSIDE}")
        .drop(_SLICE, _INDEX, _SIDE)
    )
