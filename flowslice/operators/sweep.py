"""Sweep-line algorithms for the overlapping periods of each key.

Periods are never compared pairwise. Starts and ends are first aggregated per timestamp, so the
number of rows to sort is bounded by the number of distinct timestamps, not the number of periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, min_by, posexplode, struct, when

from flowslice.functions.clock import (
    DAY,
    EPOCH,
    date_of,
    duration_ms,
    timestamp_ntz_lit,
)
from flowslice.functions.periods import Period
from flowslice.operators.grid import interval, split_on_grid
from flowslice.operators.ordered import (
    preceding_max,
    preceding_sum,
    scan,
    with_time_blocks,
)
from flowslice.session import materialize


def with_overlap_totals(df: DataFrame, key: str, period: Period) -> DataFrame:
    """Add ``overlap_count`` and ``overlap_ms``, totalled over the other periods of the same key.

    A period's overlaps are the periods that start before it ends, minus those that have ended by
    its start. The overlap duration is the integral of concurrency over it, minus its own duration.
    """
    df = _filter_valid_periods(df, key, period)
    concurrency_delta = col("starts") - col("ends")
    epoch_ms = duration_ms(timestamp_ntz_lit(EPOCH), "time").cast("decimal(15,0)")
    running_totals = scan(
        with_time_blocks(_count_endpoints(df, [key], period), key, "time", sized_by=df),
        key,
        ["time"],
        begun=preceding_sum("starts"),
        ended=preceding_sum("ends"),
        moment=preceding_sum(concurrency_delta * epoch_ms),
    )
    integral = (col("begun") - col("ended")) * epoch_ms - col("moment")
    totals = struct(
        "begun", (col("ended") + col("ends")).alias("ended"), integral.alias("area")
    )
    lookup_df = materialize(running_totals.select(key, "time", totals.alias("totals")))
    return (
        df.withColumns(period.named("_start", "_end"))
        .join(lookup_df.toDF(key, "_start", "_at_start"), [key, "_start"])
        .join(lookup_df.toDF(key, "_end", "_at_end"), [key, "_end"])
        .select(
            *df.columns,
            (col("_at_end.begun") - col("_at_start.ended") - 1).alias("overlap_count"),
            (col("_at_end.area") - col("_at_start.area") - period.milliseconds())
            .cast("long")
            .alias("overlap_ms"),
        )
    )


def merge_periods(df: DataFrame, key: str, period: Period, **sums: Column) -> DataFrame:
    """Merge each key's overlapping or adjacent periods, aggregating ``sums`` over their rows.

    Returns the key, ``period_start``, ``period_end``, the sums and ``previous_end``.
    """
    by_start_df = (
        _filter_valid_periods(df, key, period)
        .groupBy(key, period.start.alias("_start"))
        .agg(
            F.max(period.end).alias("_end"),
            *(F.sum(v).alias(name) for name, v in sums.items()),
        )
    )
    blocks_df = with_time_blocks(by_start_df, key, "_start", sized_by=df)
    scanned_df = scan(blocks_df, key, ["_start"], previous_end=preceding_max("_end"))
    is_new_period = col("previous_end").isNull() | (col("_start") > col("previous_end"))
    new_period_start = when(is_new_period, col("_start"))
    return (
        scan(scanned_df, key, ["_start"], _opened=preceding_max(new_period_start))
        .groupBy(key, coalesce(new_period_start, "_opened").alias("period_start"))
        .agg(
            F.max("_end").alias("period_end"),
            *(F.sum(name).alias(name) for name in sums),
            F.max(when(is_new_period, col("previous_end"))).alias("previous_end"),
        )
    )


def daily_peak_concurrency(df: DataFrame, key: str, period: Period) -> DataFrame:
    """Return the maximum concurrency (``peak``) per key and ``date``, and when it first occurred."""
    daily_df = split_on_grid(_filter_valid_periods(df, key, period), period, DAY)
    dated_df = daily_df.withColumn("date", date_of("bucket_start"))
    running_window = Window.partitionBy(key, "date").orderBy("time")
    return (
        _count_endpoints(dated_df, [key, "date"], interval())
        .withColumn("open", F.sum(col("starts") - col("ends")).over(running_window))
        .groupBy(key, "date")
        .agg(
            F.max("open").alias("peak"),
            min_by("time", struct(-col("open"), "time")).alias("peak_time"),
        )
    )


def _filter_valid_periods(df: DataFrame, key: str, period: Period) -> DataFrame:
    return df.filter(col(key).isNotNull() & (period.start < period.end))


def _count_endpoints(df: DataFrame, group_cols: list[str], period: Period) -> DataFrame:
    """Count the period starts and ends at each ``time``."""
    endpoints = posexplode(array(period.start, period.end)).alias("_is_end", "time")
    return (
        df.select(*group_cols, endpoints)
        .groupBy(*group_cols, "time")
        .agg(F.sum(1 - col("_is_end")).alias("starts"), F.sum("_is_end").alias("ends"))
    )
