"""Skew-resistant window functions that avoid sending all rows of a key to one task.

`with_time_blocks` splits hot keys into consecutive blocks. `scan` evaluates the window within
each block, evaluates it again over one summary row per block of a hot key, and combines the
two. The result is equivalent to using ``Window.partitionBy(key).orderBy(*order_cols)``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from flowslice.functions.clock import DAY, epoch_seconds
from flowslice.functions.columns import ColumnOrName, as_column, int_div
from flowslice.operators.bins import compute_bin_widths, is_oversized
from flowslice.session import materialize

BLOCK = "_block"
UNSPLIT_BLOCK = -(2**63)
ROWS_PER_BLOCK = 5_000
# Block sizing assumes that a key's rows span this duration. Longer logs produce smaller blocks
# and shorter logs larger ones; a factor of 100 in either direction is harmless.
NOMINAL_SPAN = 14 * DAY


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed by combining partial results of consecutive blocks."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def lag_struct(*columns: str) -> WindowMeasure:
    """Build a measure for the previous row's ``columns`` as a struct; null in a key's first row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lag(v).over(w), max_by, coalesce
    )


def lead_struct(*columns: str) -> WindowMeasure:
    """Build a measure for the next row's ``columns`` as a struct; null in a key's last row."""
    return WindowMeasure(
        struct(*columns), lambda v, w: lead(v).over(w), min_by, coalesce
    )


def preceding_sum(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the sum over all preceding rows; 0 if there are none."""
    return _aggregate_measure(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def preceding_max(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the maximum non-null value over all preceding rows."""
    return _aggregate_measure(value, F.max, greatest)


def preceding_min(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the minimum non-null value over all preceding rows."""
    return _aggregate_measure(value, F.min, least)


def following_min(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the minimum non-null value over all following rows."""
    return _aggregate_measure(value, F.min, least, backwards=True)


def with_time_blocks(
    df: DataFrame, key: str, time: str, sized_by: DataFrame, weight: int = 1
) -> DataFrame:
    """Add the `BLOCK` column: one block per cold key, and blocks as short as a minute for hot keys.

    Row counts come from ``sized_by``, normally the table that ``df`` was derived from. If that
    is a sample, ``weight`` is the number of rows that each sampled row represents.
    """
    key_counts = sized_by.groupBy(key).agg((count("*") * weight).alias("count"))
    hot_key_counts = materialize(key_counts.filter(is_oversized(ROWS_PER_BLOCK)))
    widths = compute_bin_widths(
        hot_key_counts.toDF("_slot", "count"), NOMINAL_SPAN, ROWS_PER_BLOCK
    )
    block = coalesce(int_div(epoch_seconds(time), col("_width")), lit(UNSPLIT_BLOCK))
    return df.join(widths, col(key).eqNullSafe(col("_slot")), "left").select(
        *df.columns, block.alias(BLOCK)
    )


def is_split_key() -> Column:
    """Return a condition that is true if the row's key may span multiple blocks."""
    return col(BLOCK) != UNSPLIT_BLOCK


def scan(
    df: DataFrame, key: str, order_cols: list[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure. Scans can be chained without reshuffling the rows.

    The key must not be null, and rows that tie on ``order_cols`` must be identical. `BLOCK` comes
    from `with_time_blocks`, or can be any number that is non-decreasing in that order.
    """
    block_key = [key, BLOCK]
    local_cols = {}
    summary_cols = []
    cross_block_cols = []
    combined_cols = []
    for name, measure in measures.items():
        cross_block_name = f"_carried_{name}"
        local_cols[name] = measure.over(
            measure.value, _window_spec(block_key, order_cols, measure)
        )
        summary_cols.append(
            measure.summarize(measure.value, struct(*order_cols)).alias(name)
        )
        cross_block_window = _window_spec([key], [BLOCK], measure)
        cross_block_cols.append(
            measure.over(col(name), cross_block_window).alias(cross_block_name)
        )
        combined_cols.append(
            measure.combine(col(name), col(cross_block_name)).alias(name)
        )
    block_summaries = df.filter(is_split_key()).groupBy(*block_key).agg(*summary_cols)
    # The window output already has the partitioning and ordering that a sort-merge join needs.
    return (
        df.withColumns(local_cols)
        .join(
            block_summaries.select(*block_key, *cross_block_cols).hint("merge"),
            block_key,
            "left",
        )
        .select(*df.columns, *combined_cols)
    )


def _aggregate_measure(
    value: ColumnOrName,
    agg_func: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    backwards: bool = False,
) -> WindowMeasure:
    return WindowMeasure(
        as_column(value),
        lambda v, w: agg_func(v).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        lambda v, _order: agg_func(v),
        combine,
        backwards,
    )


def _window_spec(
    partition_cols: list[str], order_cols: list[str], measure: WindowMeasure
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *(map(desc, order_cols) if measure.backwards else order_cols)
    )
