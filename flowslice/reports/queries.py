"""Entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowslice.feeds import FLOWS, POSITIONS
from flowslice.plans.movement import get_visits
from flowslice.reports import (
    cells,
    estimates,
    feed_health,
    losses,
    mobility,
    presence,
    tariffs,
    users,
)
from flowslice.session import materialize, new_scratch_path
from flowslice.sources.tables import read_feeds, read_flows, read_positions, read_table


def cell_traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's gap-filled half-hourly series, with daily and weekly comparisons."""
    return cells.traffic_series(_half_hour_totals(spark, data_dir))


def cell_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest 60-minute window per cell and day."""
    return cells.busy_hours(_half_hour_totals(spark, data_dir))


def top_cells_per_half_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 cells by traffic per half hour, with their previous rank."""
    return cells.top_cells(materialize(_half_hour_totals(spark, data_dir)))


def cell_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods in which a cell carried at least 80% of its planned capacity."""
    inventory = read_table(spark, data_dir, "cells")
    return cells.congestion_episodes(_half_hour_totals(spark, data_dir), inventory)


def cell_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find half hours in which a cell's traffic is an outlier for that time of day."""
    return cells.traffic_anomalies(_half_hour_totals(spark, data_dir))


def network_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily traffic and user counts from cell level to network level."""
    return cells.network_rollup(
        *read_feeds(spark, data_dir), read_table(spark, data_dir, "cells")
    )


def cell_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent flows per cell and day."""
    return cells.peak_concurrency(*read_feeds(spark, data_dir))


def top_users_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 users by traffic per cell."""
    return cells.top_users(*read_feeds(spark, data_dir))


def attribute_by_cell_and_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic volume per cell and tariff."""
    changes = read_table(spark, data_dir, "tariff_changes")
    return tariffs.traffic_by_tariff(*read_feeds(spark, data_dir), changes)


def running_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's traffic volume per half hour, with running totals."""
    return users.running_usage(*read_feeds(spark, data_dir))


def user_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one usage record per user and day."""
    return users.daily_usage(*read_feeds(spark, data_dir))


def user_activity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's contiguous periods of data activity."""
    return users.activity_periods(read_flows(spark, data_dir))


def period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's overlap count and duration with other flows of the same user."""
    return users.parallel_flows(read_flows(spark, data_dir))


def cell_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse a user's consecutive positions in the same cell into visits."""
    return get_visits(read_positions(spark, data_dir)).drop(
        "previous_cell_id", "next_cell_id"
    )


def cell_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users present in each cell per half hour."""
    return presence.occupancy(read_positions(spark, data_dir))


def cell_day_night_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by their main cell at night and during working hours."""
    return presence.day_night_population(read_positions(spark, data_dir))


def cell_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell time percentiles per cell."""
    return presence.dwell_percentiles(read_positions(spark, data_dir))


def handover_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers between each pair of cells."""
    return mobility.handover_matrix(*read_feeds(spark, data_dir))


def ping_pong_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell pairs with ping-pong handovers (A to B and quickly back to A)."""
    return mobility.find_ping_pong_handovers(read_positions(spark, data_dir))


def implausible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs that move between cells at an implausible speed."""
    inventory = read_table(spark, data_dir, "cells")
    return mobility.find_implausible_moves(read_positions(spark, data_dir), inventory)


def area_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between network areas by hour of departure."""
    inventory = read_table(spark, data_dir, "cells")
    return mobility.trip_matrix(read_positions(spark, data_dir), inventory)


def flow_cell_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent three-cell routes taken by active flows."""
    return mobility.find_frequent_routes(*read_feeds(spark, data_dir))


def audit_flow_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flows that violate the streaming job's assumptions, with the time and bytes lost."""
    return losses.find_assumption_violations(*read_feeds(spark, data_dir))


def reconcile_daily_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the flow feed's input bytes with attributed and unattributed bytes per day."""
    return losses.daily_reconciliation(*read_feeds(spark, data_dir))


def size_attribution_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data loss for each combination of the streaming job's three limits."""
    return losses.compute_limit_losses(*read_feeds(spark, data_dir))


def cost_of_not_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows and bytes misattributed when flows are processed immediately on delivery."""
    return losses.cost_of_not_waiting(*read_feeds(spark, data_dir))


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how far out of order each feed's records arrive."""
    flows, positions = read_feeds(spark, data_dir)
    return feed_health.disorder_profile(positions, POSITIONS).unionByName(
        feed_health.disorder_profile(flows, FLOWS)
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail data quality checks per feed, day and issue."""
    inventory = read_table(spark, data_dir, "cells")
    return feed_health.quality_report(*read_feeds(spark, data_dir), inventory)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per cell, day and overall from stored daily sketches."""
    output_path = new_scratch_path(spark, "sketches")
    sketches = estimates.store_user_sketches(
        read_positions(spark, data_dir), output_path
    )
    return estimates.estimate_distinct_users(sketches)


def approx_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of an area's users were also present on the previous day."""
    inventory = read_table(spark, data_dir, "cells")
    return estimates.estimate_returning_users(
        read_positions(spark, data_dir), inventory
    )


def approx_throughput_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate throughput quantiles per cell."""
    return estimates.estimate_throughput_quantiles(*read_feeds(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot keys (users and cells) of the position feed per day."""
    return estimates.estimate_hot_keys(read_positions(spark, data_dir))


def _half_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.half_hour_totals(*read_feeds(spark, data_dir))
