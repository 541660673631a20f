"""Mobility reports: handovers, trips and routes between cells."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    hour,
    isnull,
    lag,
    lit,
    sqrt,
    when,
)

from flowslice.feeds import flow_period
from flowslice.functions.clock import (
    HALF_HOUR,
    HOUR,
    date_of,
    duration_ms,
    duration_seconds,
)
from flowslice.operators.copies import collapse_duplicates
from flowslice.operators.lookup import lookup
from flowslice.operators.ordered import (
    preceding_max,
    lag_struct,
    scan,
    with_time_blocks,
)
from flowslice.operators.ranking import top_n_overall
from flowslice.plans.movement import get_handovers, to_change_log, get_visits
from flowslice.session import materialize

ROUTE_COLUMNS = ["first_cell_id", "second_cell_id", "third_cell_id"]


def handover_matrix(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Count handovers per source and target cell, and how many occurred during an active flow."""
    pair_counts = (
        _mark_handovers_in_flow(flows, positions)
        .groupBy("from_cell_id", "to_cell_id")
        .agg(
            F.count("*").alias("handover_count"),
            count_distinct("user_id").alias("user_count"),
            count_if("in_flow").alias("in_flow_count"),
        )
        .transform(materialize)
    )
    exit_counts = pair_counts.groupBy("from_cell_id").agg(
        F.sum("handover_count").alias("exits")
    )
    return lookup(pair_counts, exit_counts, ["from_cell_id"]).select(
        *pair_counts.columns, (col("handover_count") / col("exits")).alias("exit_share")
    )


def find_ping_pong_handovers(
    positions: DataFrame, max_dwell: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find cell pairs where users move from the first to the second and back within ``max_dwell``."""
    return (
        get_visits(positions)
        .filter(
            col("cell_id").isNotNull()
            & (col("previous_cell_id") == col("next_cell_id"))
        )
        .filter(col("exit_time") - col("entry_time") <= lit(max_dwell))
        .groupBy(
            col("previous_cell_id").alias("cell_id"),
            col("cell_id").alias("via_cell_id"),
        )
        .agg(
            F.count("*").alias("bounce_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum(duration_ms("entry_time", "exit_time")).alias("away_ms"),
        )
    )


def find_implausible_moves(
    positions: DataFrame, cells: DataFrame, min_km: float = 5, max_kmh: float = 300
) -> DataFrame:
    """Find the users and dates with a handover longer than ``min_km`` and faster than ``max_kmh``."""
    is_finite = [F.abs(name) < float("inf") for name in ("x_km", "y_km")]
    coordinates = cells.filter(is_finite[0] & is_finite[1]).select(
        "cell_id", "x_km", "y_km"
    )
    dx = col("to_x") - col("from_x")
    dy = col("to_y") - col("from_y")
    elapsed_seconds = duration_seconds("from_arrival_time", "handover_time")
    max_distance_km = elapsed_seconds * max_kmh / HOUR.total_seconds()
    implausible_km = when(
        (col("km") > min_km) & (col("km") > max_distance_km), col("km")
    )
    return (
        get_handovers(positions)
        .join(coordinates.toDF("from_cell_id", "from_x", "from_y"), "from_cell_id")
        .join(coordinates.toDF("to_cell_id", "to_x", "to_y"), "to_cell_id")
        .withColumn("km", sqrt(dx * dx + dy * dy))
        .groupBy("user_id", date_of("handover_time").alias("move_date"))
        .agg(
            F.count("*").alias("measured_moves"),
            F.count(implausible_km).alias("implausible_count"),
            F.max(implausible_km).alias("longest_km"),
        )
        .filter(col("implausible_count") > 0)
    )


def trip_matrix(
    positions: DataFrame, cells: DataFrame, min_dwell: timedelta = HALF_HOUR
) -> DataFrame:
    """Aggregate trips between consecutive stops by origin area, destination area and departure hour."""
    is_stop = isnull("exit_time") | (
        col("exit_time") - col("entry_time") >= lit(min_dwell)
    )
    stops = materialize(
        get_visits(positions)
        .filter(col("cell_id").isNotNull() & is_stop)
        .select("user_id", "cell_id", "entry_time", "exit_time")
    )
    with_blocks = with_time_blocks(stops, "user_id", "entry_time", sized_by=stops)
    with_origin = scan(
        with_blocks,
        "user_id",
        ["entry_time"],
        origin=lag_struct("cell_id", "exit_time"),
    )
    trips = with_origin.filter(col("origin.cell_id") != col("cell_id"))
    areas = cells.filter(col("area_id").isNotNull()).select("cell_id", "area_id")
    return (
        trips.withColumn("origin_cell_id", col("origin.cell_id"))
        .join(areas.toDF("origin_cell_id", "origin_area_id"), "origin_cell_id")
        .join(areas.toDF("cell_id", "destination_area_id"), "cell_id")
        .withColumn("departure_hour", hour("origin.exit_time"))
        .groupBy("origin_area_id", "destination_area_id", "departure_hour")
        .agg(
            F.count("*").alias("trip_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum(duration_ms("origin.exit_time", "entry_time")).alias("travel_ms"),
        )
    )


def find_frequent_routes(
    flows: DataFrame, positions: DataFrame, count: int = 100
) -> DataFrame:
    """Return the top three-cell sequences, ranked by the number of flows that pass through them."""
    period_keys = ["user_id", "flow_start_time", "flow_end_time"]
    period_window = Window.partitionBy(*period_keys).orderBy("valid_from")
    routes = (
        to_change_log(positions)
        .during(collapse_duplicates(flows.select(*period_keys)), flow_period())
        .filter(col("cell_id").isNotNull())
        .withColumn("second_cell_id", lag("cell_id").over(period_window))
        .filter(col("second_cell_id") != col("cell_id"))
        .withColumn("first_cell_id", lag("second_cell_id").over(period_window))
        .filter(col("first_cell_id").isNotNull())
        .withColumnRenamed("cell_id", "third_cell_id")
        .select(*period_keys, "copies", *ROUTE_COLUMNS)
        .distinct()
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("copies").alias("flow_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    return top_n_overall(
        routes, [desc("flow_count"), *ROUTE_COLUMNS], count, "route_rank"
    )


def _mark_handovers_in_flow(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Flag a handover as ``in_flow`` if one of the user's flows starts before it and ends after it."""
    handovers = materialize(
        get_handovers(positions).select(
            "user_id", col("handover_time").alias("time"), "from_cell_id", "to_cell_id"
        )
    )
    flow_starts = flows.groupBy("user_id", col("flow_start_time").alias("time")).agg(
        F.max("flow_end_time").alias("flow_end_time")
    )
    events = handovers.unionByName(flow_starts, allowMissingColumns=True)
    user_ids = handovers.select("user_id").union(flows.select("user_id"))
    # Handovers have a null flow_end_time, so they sort before flows that start at the same time.
    with_max_flow_end = scan(
        with_time_blocks(events, "user_id", "time", sized_by=user_ids),
        "user_id",
        ["time", "flow_end_time", "to_cell_id"],
        flowing_until=preceding_max("flow_end_time"),
    )
    return with_max_flow_end.filter(col("to_cell_id").isNotNull()).withColumn(
        "in_flow", col("flowing_until") > col("time")
    )
