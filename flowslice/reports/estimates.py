"""Approximate metrics from bounded-size sketches, for when exact aggregation is too expensive.

Sketches are built per task and then merged, so hot cells or dates do not increase the shuffle
size. IDs are hashed first, because the distinct-count sketches skip empty strings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    least,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from flowslice.functions.clock import date_of
from flowslice.plans.attribution import split_flows_by_cell
from flowslice.sources.stored import StoredTable

# 2**14 registers or samples give a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14
USER_SKETCH_SCHEMA = (
    "cell_id string, seen_date date, position_count bigint, user_sketch binary"
)

RATE_QUANTILES = {"rate_p05": 0.05, "rate_p50": 0.5, "rate_p95": 0.95}


def store_user_sketches(positions: DataFrame, output: str) -> DataFrame:
    """Write an HLL sketch of users per cell and date to ``user_sketches`` and read the table back."""
    table = StoredTable(
        positions.sparkSession, output, "user_sketches", USER_SKETCH_SCHEMA
    )
    table.replace(
        positions.dropna(subset=["user_id", "cell_id"])
        .groupBy("cell_id", date_of("arrival_time").alias("seen_date"))
        .agg(
            count("*").alias("position_count"),
            hll_sketch_agg(xxhash64("user_id"), SKETCH_SIZE_LOG2).alias("user_sketch"),
        )
    )
    return table.read()


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users over a cube of cell and date; rolled-up dimensions are null."""
    return sketches.cube("cell_id", "seen_date").agg(
        F.sum("position_count").alias("position_count"),
        hll_sketch_estimate(hll_union_agg("user_sketch")).alias("approx_users"),
    )


def estimate_returning_users(positions: DataFrame, cells: DataFrame) -> DataFrame:
    """Estimate distinct users per area and date, and how many were also there the previous day."""
    areas = cells.select("cell_id", "area_id").dropna()
    area_window = Window.partitionBy("area_id").orderBy("seen_date")
    is_consecutive_day = lag("seen_date").over(area_window) == date_sub("seen_date", 1)
    returning_users = theta_sketch_estimate(
        theta_intersection("sketch", "sketch_before")
    )
    return (
        positions.filter(col("user_id").isNotNull())
        .join(areas, "cell_id")
        .groupBy("area_id", date_of("arrival_time").alias("seen_date"))
        .agg(theta_sketch_agg(xxhash64("user_id"), SKETCH_SIZE_LOG2).alias("sketch"))
        .withColumn(
            "sketch_before", when(is_consecutive_day, lag("sketch").over(area_window))
        )
        .withColumn("approx_users", theta_sketch_estimate("sketch"))
        .select(
            "area_id",
            "seen_date",
            "approx_users",
            least(zeroifnull(returning_users), "approx_users").alias(
                "approx_returning"
            ),
        )
    )


def estimate_throughput_quantiles(
    flows: DataFrame, positions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile flow throughput per cell, in bytes per second."""
    rate = col("flow_bytes") / (col("flow_ms") / 1000)
    quantiles = percentile_approx(
        rate, list(RATE_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        split_flows_by_cell(flows.filter(col("bytes") > 0), positions)
        .filter(col("cell_id").isNotNull())
        .groupBy("cell_id")
        .agg(
            count("*").alias("sub_flow_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RATE_QUANTILES)
            ),
        )
    )


def estimate_hot_keys(
    positions: DataFrame, share: float = 0.0015, margin: float = 0.0005
) -> DataFrame:
    """Find the users and cells that account for roughly ``share`` or more of a day's positions.

    The count error is less than ``margin`` times the day's row count, so every key above
    ``share + margin`` is reported and none below ``share - margin``.
    """
    top_k = round(1 / (share - margin)) + 1
    # A frequent-items sketch that tracks n items has an error below 3/n of the row count.
    max_items_tracked = max(round(3 / margin), top_k)
    daily_top_keys = positions.groupBy(date_of("arrival_time").alias("seen_date")).agg(
        count("*").alias("day_rows"),
        *(
            expr(f"approx_top_k({kind}_id, {top_k}, {max_items_tracked})").alias(kind)
            for kind in ("user", "cell")
        ),
    )
    return (
        daily_top_keys.unpivot(
            ["seen_date", "day_rows"], ["user", "cell"], "key_kind", "frequent"
        )
        .select("*", inline("frequent").alias("key_value", "approx_rows"))
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= col("day_rows") * share)
        )
        .select("seen_date", "key_kind", "key_value", "day_rows", "approx_rows")
    )
