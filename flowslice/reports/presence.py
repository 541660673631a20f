"""Reports on user presence per cell, independent of data usage."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from flowslice.functions.clock import (
    DAY,
    HALF_HOUR,
    HOUR,
    SECOND,
    bucket_number,
    duration_ms,
)
from flowslice.functions.columns import int_div, sum_or_zero
from flowslice.operators.grid import interval, split_on_grid
from flowslice.plans.movement import get_observed_stays, stay_period, get_visits

# Weekly time windows: an hour range and the number of days it applies to, starting on Monday.
NIGHT = {"from_hour": 0, "to_hour": 6, "days_per_week": 7}
WORKING_HOURS = {"from_hour": 9, "to_hour": 17, "days_per_week": 5}

# The Unix epoch falls on a Thursday.
MONDAY_TO_EPOCH = timedelta(days=3)

BUCKETS_PER_CHUNK = 48
SEGMENTS_PER_TASK = 1_000_000


def occupancy(positions: DataFrame, grid: timedelta = HALF_HOUR) -> DataFrame:
    """Return distinct users, presence time and users at bucket start per cell and bucket.

    Only a user's first stay in each cell and bucket is counted, which avoids a distinct
    aggregation. Partitions are sized by the number of segments after splitting, not by the
    number of stays.
    """
    chunks = split_on_grid(
        get_observed_stays(positions), stay_period(), grid * BUCKETS_PER_CHUNK
    )
    key_cols = ["user_id", "cell_id", "stretch"]
    stays = chunks.select(
        "user_id", "cell_id", "bucket_start", "interval_start_time", "interval_end_time"
    ).toDF(*key_cols, "arrival_time", "departure_time")
    prev_departure = lag("departure_time").over(
        Window.partitionBy(*key_cols).orderBy("arrival_time")
    )
    is_first_stay = isnull("left_at") | (col("left_at") <= col("bucket_start"))
    is_present_at_start = col("interval_start_time") == col("bucket_start")
    return (
        stays.repartition(_estimate_num_partitions(positions, grid), *key_cols)
        .withColumn("left_at", prev_departure)
        .transform(split_on_grid, stay_period(), grid)
        .groupBy("cell_id", "bucket_start")
        .agg(
            count_if(is_first_stay).alias("user_count"),
            F.sum(interval().milliseconds()).alias("presence_ms"),
            count_if(is_present_at_start).alias("users_at_start"),
        )
    )


def day_night_population(positions: DataFrame) -> DataFrame:
    """Count the users for whom each cell is the main cell at night, in working hours, or both."""

    def get_main_cell(seconds_col: str) -> Column:
        longest_first = when(col(seconds_col) > 0, struct(-col(seconds_col), "cell_id"))
        return min_by("cell_id", longest_first)

    def sum_window_seconds(time_window: dict[str, int]) -> Column:
        at_arrival = _cumulative_window_seconds("arrival_time", **time_window)
        return F.sum(
            _cumulative_window_seconds("departure_time", **time_window) - at_arrival
        )

    per_user = (
        get_observed_stays(positions)
        .groupBy("user_id", "cell_id")
        .agg(
            sum_window_seconds(NIGHT).alias("night"),
            sum_window_seconds(WORKING_HOURS).alias("day"),
        )
        .groupBy("user_id")
        .agg(
            get_main_cell("night").alias("night_cell"),
            get_main_cell("day").alias("day_cell"),
        )
    )
    main_cells = array_distinct(array_compact(array("night_cell", "day_cell")))
    is_night_cell, is_day_cell = (
        col("cell_id") == col(name) for name in ("night_cell", "day_cell")
    )
    return (
        per_user.withColumn("cell_id", explode(main_cells))
        .groupBy("cell_id")
        .agg(
            count_if(is_night_cell).alias("night_users"),
            count_if(is_day_cell).alias("day_users"),
            count_if(is_night_cell & is_day_cell).alias("both_users"),
        )
    )


def dwell_percentiles(
    positions: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return exact dwell time percentiles of completed visits per cell.

    The aggregate keeps a count per distinct duration and merges the counts across tasks, so its
    buffer is bounded by the log's time span in seconds, not by a cell's number of visits.
    """
    percentiles = [
        expr(f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY visit_ms)")
        .cast("long")
        .alias(f"p{percent}_ms")
        for percent in percents
    ]
    return (
        get_visits(positions)
        .filter(col("cell_id").isNotNull() & (col("entry_time") < col("exit_time")))
        .withColumn("visit_ms", duration_ms("entry_time", "exit_time"))
        .groupBy("cell_id")
        .agg(
            count("*").alias("visit_count"),
            *percentiles,
            F.max("visit_ms").alias("max_ms"),
        )
    )


def _estimate_num_partitions(positions: DataFrame, grid: timedelta) -> int:
    """Estimate the partition count from the expected number of segments.

    A segment starts at each position and at each bucket boundary after a user's first position.
    """
    log_end = positions.agg(F.max("arrival_time")).scalar()
    num_boundaries = bucket_number(log_end, grid) - bucket_number("first_seen", grid)
    user_groups = positions.filter(isnotnull("user_id")).groupBy("user_id")
    per_user = user_groups.agg(
        count("*").alias("count"), F.min("arrival_time").alias("first_seen")
    )
    segment_total = per_user.select(
        (col("count") + num_boundaries).alias("pieces")
    ).agg(sum_or_zero("pieces"))
    parallelism = positions.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, segment_total.first()[0] // SEGMENTS_PER_TASK + 1)


def _cumulative_window_seconds(
    time: str, from_hour: int, to_hour: int, days_per_week: int
) -> Column:
    """Return the cumulative seconds inside the weekly time window up to ``time``.

    A stay's overlap with the window is the value at departure minus the value at arrival.
    """
    day_secs = DAY // SECOND
    week_secs = 7 * DAY // SECOND
    window_start = from_hour * HOUR // SECOND
    window_secs = (to_hour - from_hour) * HOUR // SECOND
    since_monday = bucket_number(time, SECOND) + MONDAY_TO_EPOCH // SECOND
    week_offset = pmod(since_monday, week_secs)
    today = least(
        greatest(week_offset % day_secs - window_start, lit(0)), lit(window_secs)
    )
    this_week = least(
        int_div(week_offset, day_secs) * window_secs + today,
        lit(days_per_week * window_secs),
    )
    return (
        int_div(since_monday - week_offset, week_secs) * (days_per_week * window_secs)
        + this_week
    )
