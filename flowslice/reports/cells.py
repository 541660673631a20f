"""Capacity reports: the attributed traffic of each cell over time.

Most reports start from totals per cell and half hour, so the size of a per-cell window partition
is bounded by the date range, regardless of traffic. Totals that overflow 64 bits are reported as null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    get,
    grouping,
    lag,
    lead,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from flowslice.functions.clock import (
    DAY,
    HALF_HOUR,
    bucket_number,
    bucket_start,
    date_of,
    shift_time,
)
from flowslice.functions.columns import (
    try_cast_long,
    narrow_totals,
    int_div,
    to_decimal,
    decimal_sum,
)
from flowslice.operators.grid import fan_out, interval
from flowslice.operators.ranking import top_n_per_group
from flowslice.operators.sweep import daily_peak_concurrency
from flowslice.plans.attribution import (
    split_flows_by_cell,
    sub_flow_period,
    build_traffic_slices,
)

HALF_HOURS_PER_DAY = DAY // HALF_HOUR
ROLLUP_LEVELS = ["cell", "site", "area", "network"]


def half_hour_of_day(time_col: str = "bucket_start") -> Column:
    return pmod(bucket_number(time_col, HALF_HOUR), HALF_HOURS_PER_DAY)


def half_hour_traffic(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate bytes, active time, slices and distinct users per cell and half hour."""
    return (
        build_traffic_slices(flows, positions)
        .groupBy("cell_id", "bucket_start")
        .agg(
            try_cast_long(decimal_sum("interval_bytes")).alias("total_bytes"),
            F.sum(interval().milliseconds()).alias("active_ms"),
            F.count("*").alias("slice_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )


def half_hour_totals(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Return decimal ``total_bytes`` per non-null cell and half hour, for the reports below."""
    located_slices = build_traffic_slices(flows, positions).filter(
        col("cell_id").isNotNull()
    )
    total_bytes = decimal_sum("interval_bytes").alias("total_bytes")
    return located_slices.groupBy("cell_id", "bucket_start").agg(total_bytes)


def traffic_series(totals: DataFrame) -> DataFrame:
    """Build a zero-filled series per cell, with a rolling 24-hour total and week-over-week change."""
    cell_window = Window.partitionBy("cell_id").orderBy("bucket")
    buckets_to_next = coalesce(lead("bucket").over(cell_window) - col("bucket"), lit(1))
    sparse = totals.withColumn("bucket", bucket_number("bucket_start", HALF_HOUR))
    dense = fan_out(
        sparse.withColumn("steps", buckets_to_next), col("steps"), "step"
    ).select(
        "cell_id",
        (col("bucket") + col("step")).alias("bucket"),
        when(col("step") == 0, col("total_bytes")).otherwise(0).alias("total_bytes"),
    )
    trailing_day_window = cell_window.rowsBetween(1 - HALF_HOURS_PER_DAY, 0)
    previous_week_bytes = lag("total_bytes", 7 * HALF_HOURS_PER_DAY).over(cell_window)
    return dense.select(
        "cell_id",
        bucket_start("bucket", HALF_HOUR).alias("bucket_start"),
        "total_bytes",
        F.sum("total_bytes").over(trailing_day_window).alias("trailing_day_bytes"),
        (col("total_bytes") - previous_week_bytes).alias("week_change_bytes"),
    ).transform(narrow_totals)


def busy_hours(totals: DataFrame) -> DataFrame:
    """Find the busiest two consecutive half hours per cell and date, taking the earliest on ties."""
    map_entry = struct(half_hour_of_day().cast("int"), "total_bytes")
    daily_totals = totals.groupBy(
        "cell_id", date_of("bucket_start").alias("traffic_date")
    ).agg(
        map_from_entries(collect_list(map_entry)).alias("by_half_hour"),
        F.sum("total_bytes").alias("day_bytes"),
    )

    def sum_hour_bytes(start_slot: Column) -> Column:
        first, second = (
            try_element_at("by_half_hour", start_slot + offset) for offset in (0, 1)
        )
        return zeroifnull(first) + zeroifnull(second)

    start_slots = sequence(lit(0), lit(HALF_HOURS_PER_DAY - 2))
    busy_slot = array_position("hours", array_max("hours")) - 1
    midnight = col("traffic_date").cast("timestamp_ntz")
    return (
        daily_totals.withColumn("hours", transform(start_slots, sum_hour_bytes))
        .select(
            "cell_id",
            "traffic_date",
            shift_time(midnight, busy_slot, HALF_HOUR).alias("busy_start"),
            array_max("hours").alias("busy_bytes"),
            "day_bytes",
        )
        .transform(narrow_totals)
    )


def top_cells(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top cells by bytes per half hour, with their rank in the previous half hour.

    To avoid a full ranking, a top cell's previous rank is computed by counting the cells that
    sorted at or before it. ``totals`` is read three times, so pass a materialized table.
    """
    order_by = [desc("total_bytes"), "cell_id"]
    top_ranked = top_n_per_group(totals, ["bucket_start"], order_by, count, "cell_rank")
    previous_totals = totals.select(
        shift_time("bucket_start", 1, HALF_HOUR), "cell_id", "total_bytes"
    )
    ranks_at_or_above = (col("rival_bytes") > col("own_bytes")) | (
        (col("rival_bytes") == col("own_bytes")) & (col("rival_id") <= col("cell_id"))
    )
    join_keys = ["bucket_start", "cell_id"]
    previous_ranks = (
        top_ranked.join(previous_totals.toDF(*join_keys, "own_bytes"), join_keys)
        .join(
            previous_totals.toDF("bucket_start", "rival_id", "rival_bytes"),
            "bucket_start",
        )
        .groupBy(*join_keys)
        .agg(count_if(ranks_at_or_above).cast("int").alias("previous_rank"))
    )
    return (
        narrow_totals(top_ranked)
        .join(previous_ranks, join_keys, "left")
        .select("bucket_start", "cell_rank", "cell_id", "total_bytes", "previous_rank")
    )


def congestion_episodes(
    totals: DataFrame, cells: DataFrame, load_percent: int = 80
) -> DataFrame:
    """Find runs of consecutive half hours with a cell at or above ``load_percent`` of capacity."""
    capacities = cells.filter(col("capacity_bytes") > 0).select(
        "cell_id", "capacity_bytes"
    )
    row_number = F.row_number().over(
        Window.partitionBy("cell_id").orderBy("bucket_start")
    )
    return (
        totals.join(capacities, "cell_id")
        .filter(
            to_decimal("total_bytes") * 100
            >= to_decimal("capacity_bytes") * load_percent
        )
        .withColumn("episode", bucket_number("bucket_start", HALF_HOUR) - row_number)
        .groupBy("cell_id", "episode")
        .agg(
            F.min("bucket_start").alias("episode_start"),
            shift_time(F.max("bucket_start"), 1, HALF_HOUR).alias("episode_end"),
            F.sum("total_bytes").alias("total_bytes"),
            F.max(col("total_bytes").cast("double") / col("capacity_bytes")).alias(
                "peak_load"
            ),
        )
        .drop("episode")
        .transform(narrow_totals)
    )


def traffic_anomalies(
    totals: DataFrame, mad_threshold: int = 10, min_days: int = 7
) -> DataFrame:
    """Find half hours whose traffic is an outlier for that cell and time of day.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the median.
    """
    time_of_day_window = Window.partitionBy("cell_id", "time_of_day")

    def lower_median(value: Column) -> Column:
        sorted_daily_values = sort_array(collect_list(value).over(time_of_day_window))
        return get(sorted_daily_values, int_div(col("days") - 1, 2).cast("int"))

    deviation = F.abs(col("total_bytes") - col("median_bytes"))
    return (
        totals.withColumn("time_of_day", half_hour_of_day())
        .withColumn("days", F.count("*").over(time_of_day_window))
        .filter(col("days") >= min_days)
        .withColumn("median_bytes", lower_median(col("total_bytes")))
        .withColumn("spread_bytes", lower_median(deviation))
        .filter(
            (col("spread_bytes") > 0)
            & (deviation > col("spread_bytes") * mad_threshold)
        )
        .select(
            "cell_id", "bucket_start", "total_bytes", "median_bytes", "spread_bytes"
        )
        .transform(narrow_totals)
    )


def network_rollup(
    flows: DataFrame, positions: DataFrame, cells: DataFrame
) -> DataFrame:
    """Roll up daily bytes and distinct users at the cell, site, area and network levels."""
    hierarchy = ["area_id", "site_id", "cell_id"]
    user_totals = (
        build_traffic_slices(flows, positions)
        .groupBy(date_of("bucket_start").alias("traffic_date"), "cell_id", "user_id")
        .agg(decimal_sum("interval_bytes").alias("bytes"))
        .join(cells.select(*hierarchy), "cell_id", "left")
    )
    grouping_sets = [
        ["traffic_date", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    level_index = sum(grouping(name) for name in hierarchy)
    return (
        user_totals.groupingSets(grouping_sets, "traffic_date", *hierarchy)
        .agg(
            get(lit(ROLLUP_LEVELS), level_index).alias("rollup_level"),
            try_cast_long(F.sum("bytes")).alias("total_bytes"),
            count_distinct("user_id").alias("user_count"),
        )
        .select("traffic_date", "rollup_level", *hierarchy, "total_bytes", "user_count")
    )


def peak_concurrency(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the peak number of concurrent flows per cell and date."""
    peaks = daily_peak_concurrency(
        split_flows_by_cell(flows, positions), "cell_id", sub_flow_period()
    )
    return peaks.withColumnsRenamed({"date": "traffic_date", "peak": "peak_flows"})


def top_users(flows: DataFrame, positions: DataFrame, count: int = 5) -> DataFrame:
    """Return the top users by bytes in each cell, with their share of its traffic."""
    user_totals = (
        build_traffic_slices(flows, positions)
        .filter(col("cell_id").isNotNull())
        .groupBy("cell_id", "user_id")
        .agg(decimal_sum("interval_bytes").alias("user_bytes"))
    )
    cell_totals = user_totals.groupBy("cell_id").agg(
        F.sum("user_bytes").alias("cell_bytes")
    )
    cell_bytes = col("cell_bytes").cast("double")
    share = when(cell_bytes > 0, col("user_bytes") / cell_bytes)
    return (
        top_n_per_group(
            user_totals,
            ["cell_id"],
            [desc("user_bytes"), "user_id"],
            count,
            "user_rank",
        )
        .join(cell_totals, "cell_id")
        .select(
            "cell_id", "user_rank", "user_id", "user_bytes", share.alias("byte_share")
        )
        .transform(narrow_totals)
    )
