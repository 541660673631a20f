"""Standalone queries that run individual attribution steps on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from flowslice.feeds import FLOW_KEY, FLOWS, POSITIONS, flow_period
from flowslice.functions import clock
from flowslice.functions.clock import DAY, HALF_HOUR
from flowslice.functions.periods import Period
from flowslice.functions.shares import prorate
from flowslice.operators import grid, history
from flowslice.plans import attribution, lookups, movement
from flowslice.plans.attribution import LIVE_LIMITS
from flowslice.sources.tables import read_feeds, read_flows, read_positions


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flow to its user's position as of the flow's end time."""
    return lookups.position_at_flow_end(*read_feeds(spark, data_dir))


def asof_join_with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each flow's start and end cells, ignoring positions more than a day old."""
    return lookups.flow_endpoints(*read_feeds(spark, data_dir))


def interval_join_sub_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each flow at its user's position changes."""
    return attribution.sub_flows(*read_feeds(spark, data_dir))


def split_on_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flows into half-hour buckets and prorate bytes by duration, ignoring location."""
    prorated_bytes = prorate(
        "bytes", grid.interval().milliseconds(), flow_period().milliseconds()
    )
    return grid.split_on_grid(read_flows(spark, data_dir), flow_period()).select(
        "flow_id",
        "user_id",
        "flow_end_time",
        "bucket_start",
        "bucket_index",
        "interval_start_time",
        "interval_end_time",
        prorated_bytes.alias("interval_bytes"),
    )


def attribute_flows_conserving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slices whose bytes sum exactly to their flow's total."""
    return attribution.attribute_exactly(*read_feeds(spark, data_dir))


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position with its user's previous 19 cells and arrival times within a day."""
    return lookups.position_history(read_positions(spark, data_dir))


def unpivot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent positions available to the live job for each flow, as ranked rows."""
    return lookups.history_at_flow_end(*read_feeds(spark, data_dir))


def latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position for each user."""
    return movement.get_latest_positions(read_positions(spark, data_dir))


def stay_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the position log to numbered stays."""
    return movement.get_stays(read_positions(spark, data_dir))


def order_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all slices sorted by event time, flow id and start time."""
    return attribution.sort_slices(attribution.attribute(*read_feeds(spark, data_dir)))


def slice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's lineage: flow key, sub-flow id and slice id."""
    slices = attribution.cut_into_slices(
        attribution.sub_flows(*read_feeds(spark, data_dir))
    )
    return attribution.name_slices(slices).select(
        *FLOW_KEY, "sub_flow_id", "flow_interval"
    )


def prorate_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each flow's bytes across its stays, without time bucketing."""
    prorated_bytes = prorate(
        "flow_bytes", attribution.sub_flow_period().milliseconds(), "flow_ms"
    )
    return attribution.split_flows_by_cell(*read_feeds(spark, data_dir)).select(
        *FLOW_KEY,
        "cell_id",
        "sub_flow_start_time",
        "sub_flow_end_time",
        prorated_bytes.alias("sub_flow_bytes"),
    )


def project_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename flow columns to match the slice table and add the feed name."""
    return read_flows(spark, data_dir).select(
        lit(FLOWS.name).alias("feed"),
        col(FLOWS.event_time).alias("rowtime"),
        "flow_id",
        "flow_start_time",
        "flow_end_time",
        col("bytes").alias("flow_bytes"),
        "user_id",
    )


def filter_known_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the populated history entries and non-null cells at each history rank."""
    wide_history = lookups.position_history(read_positions(spark, data_dir))
    unpivoted = history.unpivot_history(
        wide_history, lookups.history_columns(), "cell_id", "arrival_time"
    )
    return unpivoted.groupBy("history_rank").agg(
        count("*").alias("known_positions"), count("cell_id").alias("known_cells")
    )


def filter_nonempty_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows with a positive duration, the only ones that can be attributed."""
    return (
        read_flows(spark, data_dir)
        .filter(flow_period().is_nonempty())
        .select(*FLOWS.columns)
    )


def clip_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each flow to the day on which it ends."""
    clipped_period = flow_period().clip(
        Period(clock.floor_to_grid("flow_end_time", DAY), "flow_end_time")
    )
    return (
        read_flows(spark, data_dir)
        .filter(clipped_period.is_nonempty())
        .select(
            *FLOW_KEY,
            clipped_period.start.alias("clipped_start_time"),
            clipped_period.milliseconds().alias("clipped_ms"),
        )
    )


def duration_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flow's duration and delivery delay in milliseconds."""
    return read_flows(spark, data_dir).select(
        *FLOW_KEY,
        flow_period().milliseconds().alias("flow_ms"),
        clock.duration_ms("flow_end_time", "received_time").alias("delay_ms"),
    )


def floor_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position with the start of its half-hour bucket."""
    bucket_start = clock.floor_to_grid("arrival_time").alias("bucket_start")
    return read_positions(spark, data_dir).select(*POSITIONS.columns, bucket_start)


def shift_by_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live job's attribution cutoff for each flow, assuming its user does not move."""
    first_bucket = clock.floor_to_grid("flow_start_time")
    cutoff = clock.shift_time(first_bucket, LIVE_LIMITS.max_buckets, HALF_HOUR)
    return read_flows(spark, data_dir).select(
        *FLOW_KEY, cutoff.alias("attributable_until")
    )


def fanout_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each flow into one row per bucket index allowed by the live job."""
    flows = read_flows(spark, data_dir).select(*FLOW_KEY)
    return grid.fan_out(flows, LIVE_LIMITS.max_buckets, "bucket_index")
