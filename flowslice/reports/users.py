"""Per-user usage reports. Totals that overflow a 64-bit integer are null."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from flowslice.feeds import flow_period
from flowslice.functions.clock import date_of, duration_ms
from flowslice.functions.columns import (
    try_cast_long,
    narrow_totals,
    to_decimal,
    decimal_sum,
)
from flowslice.operators.sweep import merge_periods, with_overlap_totals
from flowslice.plans.attribution import build_traffic_slices


def running_usage(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each user's bytes per half hour, with daily and overall running totals.

    Slices are pre-aggregated, so the window functions process one row per half hour regardless
    of how many flows a user has.
    """

    def running_total(*partition_cols):
        window = Window.partitionBy(*partition_cols).orderBy("bucket_start")
        return F.sum("bucket_bytes").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    return (
        build_traffic_slices(flows, positions)
        .groupBy("user_id", "bucket_start")
        .agg(decimal_sum("interval_bytes").alias("bucket_bytes"))
        .withColumn("total_bytes_so_far", running_total("user_id"))
        .withColumn(
            "day_bytes_so_far", running_total("user_id", date_of("bucket_start"))
        )
        .select(
            "user_id",
            "bucket_start",
            "bucket_bytes",
            "day_bytes_so_far",
            "total_bytes_so_far",
        )
        .transform(narrow_totals)
    )


def daily_usage(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Return total bytes, time online, cell count and main cell per user and date."""
    # A user is in one cell at a time, so this yields at most one row per user and start time.
    per_start = (
        build_traffic_slices(flows, positions)
        .groupBy("user_id", "cell_id", col("interval_start_time").alias("start"))
        .agg(
            F.max("interval_end_time").alias("end"),
            decimal_sum("interval_bytes").alias("bytes"),
        )
        .withColumn("usage_date", date_of("start"))
    )
    preceding_window = (
        Window.partitionBy("user_id", "usage_date")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_from = least(
        greatest("start", F.max("end").over(preceding_window)), "end"
    )
    by_volume = when(col("cell_id").isNotNull(), struct(-col("bytes"), "cell_id"))
    return (
        per_start.withColumn("uncovered_from", uncovered_from)
        .groupBy("user_id", "usage_date", "cell_id")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum(duration_ms("uncovered_from", "end")).alias("ms"),
        )
        .groupBy("user_id", "usage_date")
        .agg(
            try_cast_long(F.sum("bytes")).alias("total_bytes"),
            F.sum("ms").alias("online_ms"),
            count("cell_id").alias("cell_count"),
            min_by("cell_id", by_volume).alias("main_cell_id"),
        )
    )


def activity_periods(flows: DataFrame) -> DataFrame:
    """Merge each user's flows into contiguous periods, with the idle time before each."""
    sum_exprs = {"flow_count": lit(1), "total_bytes": to_decimal(zeroifnull("bytes"))}
    periods = narrow_totals(merge_periods(flows, "user_id", flow_period(), **sum_exprs))
    idle_ms = duration_ms("previous_end", "period_start")
    return periods.withColumn("idle_before_ms", idle_ms).drop("previous_end")


def parallel_flows(flows: DataFrame) -> DataFrame:
    """Return each flow's overlap count and duration with other flows of the same user."""
    periods = flows.select("user_id", "flow_id", "flow_start_time", "flow_end_time")
    return with_overlap_totals(periods, "user_id", flow_period())
