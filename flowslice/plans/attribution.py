"""Attribute flows to cells and time buckets.

A *sub-flow* is the part of a flow that overlaps one of its user's stays. A *slice* is the part of
a sub-flow that falls in one bucket, with the flow's bytes prorated by duration.
Time before a user's first position is not attributed, and neither are zero-duration flows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, desc_nulls_first, lit, zeroifnull

from flowslice.feeds import FLOW_KEY, FLOWS, flow_period
from flowslice.functions.clock import DAY, HALF_HOUR, TICK, shift_time
from flowslice.functions.columns import lineage_id, int_div
from flowslice.functions.limbs import LIMBS, split_into_limbs, limbs_to_long
from flowslice.functions.periods import Period
from flowslice.functions.shares import prorate, prorate_exactly
from flowslice.operators.change_log import validity_period
from flowslice.operators.copies import Transform, transform_with_duplicates
from flowslice.operators.grid import interval, split_on_grid
from flowslice.operators.lookup import broadcast_if_small
from flowslice.operators.placement import HashPartitioner, DatePartitioner
from flowslice.operators.timeline import join_recent_changes
from flowslice.plans.movement import to_change_log

SUB_FLOW_SCHEMA = (
    "user_id string, flow_id string, flow_start_time timestamp_ntz, flow_end_time timestamp_ntz, "
    "flow_bytes bigint, flow_ms bigint, sub_flow_id string, cell_id string, "
    "sub_flow_start_time timestamp_ntz, sub_flow_end_time timestamp_ntz"
)
SLICE_SCHEMA = (
    "rowtime timestamp_ntz, flow_id string, flow_start_time timestamp_ntz, "
    "flow_end_time timestamp_ntz, flow_bytes bigint, user_id string, cell_id string, "
    "flow_interval string, interval_start_time timestamp_ntz, interval_end_time timestamp_ntz, "
    "interval_bytes bigint, cumulative_bytes bigint"
)
SUB_FLOW_COLUMNS = [field.split()[0] for field in SUB_FLOW_SCHEMA.split(", ")]
SLICE_COLUMNS = [field.split()[0] for field in SLICE_SCHEMA.split(", ")]
SLICE_ORDER = ["rowtime", "flow_id", "interval_start_time"]

# The flow key, end time first: sorts are faster when the leading column has few ties.
FLOW_PARTITIONER = HashPartitioner(["flow_end_time", "flow_id", "user_id"])


@dataclass(frozen=True)
class Limits:
    """Limits on how much of a flow is attributed. The defaults match the live job.

    Bytes beyond a limit are dropped, not redistributed.

    Attributes:
        max_positions: Maximum number of the user's positions to use, latest first.
        history: Maximum age of a position relative to the latest one.
        max_buckets: Maximum number of buckets per sub-flow, earliest first.
    """

    max_positions: int = 20
    history: timedelta = DAY
    max_buckets: int = 8

    def __post_init__(self) -> None:
        if (
            self.max_positions < 1
            or self.max_buckets < 1
            or self.history < timedelta(0)
        ):
            raise ValueError(
                f"limits must allow at least one position and one bucket: {self}"
            )

    def admit_stay(self) -> Column:
        """Return a predicate for `ranked_stays` rows within the position and history limits."""
        return (col("history_rank") < self.max_positions) & (
            col("history_age") <= lit(self.history)
        )


LIVE_LIMITS = Limits()


def sub_flow_period() -> Period:
    return Period("sub_flow_start_time", "sub_flow_end_time")


def attribute(
    flows: DataFrame,
    positions: DataFrame,
    grid: timedelta = HALF_HOUR,
    limits: Limits | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Build the slice table: flow bytes by cell and bucket, with lineage ids and running totals.

    ``flow_interval`` has the form ``flow-rank-bucket``, where the rank counts back from the user's
    latest position at the flow's end and the bucket counts forward within the sub-flow. Running
    totals that overflow 64 bits are null; `find_overflowed_flows` lists the affected flows.

    Set ``by_date`` if the output will be partitioned by end date. This requires counting flows
    per date first, but each task then covers few dates and writes few files.
    """
    placement = (
        DatePartitioner.fit(flows, FLOW_PARTITIONER.key, "flow_end_time")
        if by_date
        else FLOW_PARTITIONER
    )
    max_buckets = limits and limits.max_buckets
    build_slices = partial(
        _with_running_totals, grid=grid, max_buckets=max_buckets, placement=placement
    )
    rank_stays = partial(ranked_stays, placement=placement)
    return _adjust_totals_per_copy(
        _transform_sub_flows(flows, positions, limits, rank_stays, build_slices)
    )


def sub_flows(
    flows: DataFrame, positions: DataFrame, limits: Limits | None = None
) -> DataFrame:
    """Build the sub-flow table by splitting each flow at its user's position changes."""
    rank_stays = newest_stays if limits else ranked_stays
    sub_flows_df = _transform_sub_flows(
        flows, positions, limits, rank_stays, lambda df: df
    )
    return sub_flows_df.select(*SUB_FLOW_COLUMNS)


def find_overflowed_flows(slices: DataFrame) -> DataFrame:
    """Return the flows in a slice table whose running byte total overflowed."""
    is_overflowed = col("interval_bytes").isNotNull() & col("cumulative_bytes").isNull()
    return (
        slices.filter(is_overflowed)
        .select(*FLOW_KEY, "flow_start_time", "flow_bytes")
        .distinct()
    )


def split_flows_by_cell(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Build sub-flows for aggregation, omitting lineage ids to avoid a shuffle after the join."""
    return _clip_to_stay(to_change_log(positions).during(flows, flow_period()))


def build_traffic_slices(
    flows: DataFrame, positions: DataFrame, grid: timedelta = HALF_HOUR
) -> DataFrame:
    """Build slices for aggregation, without lineage ids or running totals."""
    return cut_into_slices(split_flows_by_cell(flows, positions), grid)


def attribute_exactly(
    flows: DataFrame, positions: DataFrame, grid: timedelta = HALF_HOUR
) -> DataFrame:
    """Build billing slices, which sum exactly to a flow's bytes if stays cover the whole flow."""
    return split_on_grid(
        split_flows_by_cell(flows, positions), sub_flow_period(), grid
    ).select(
        "user_id",
        "flow_id",
        "flow_start_time",
        "flow_end_time",
        "flow_bytes",
        "cell_id",
        "interval_start_time",
        "interval_end_time",
        prorate_exactly("flow_bytes", interval(), flow_period()).alias(
            "interval_bytes"
        ),
    )


def ranked_stays(
    flows: DataFrame,
    positions: DataFrame,
    depth: int | None = None,
    placement: HashPartitioner = FLOW_PARTITIONER,
) -> DataFrame:
    """Join each flow row to the stays it overlaps, ranked latest first.

    ``history_rank`` counts the user's later positions up to the flow's end, and ``history_age``
    is the time until the latest of them. A position exactly at the flow's end is also ranked and
    returned, with an empty sub-flow. If ``depth`` is set, only ranks below it are exact and
    complete. Duplicates of a row go to the same task, so collapse them into counts first if they
    could cause skew.
    """
    inclusive_period = Period("flow_start_time", shift_time("flow_end_time", 1, TICK))
    latest_first_window = placement.window("flow_start_time", "bytes").orderBy(
        desc("valid_from"), desc_nulls_first("valid_to")
    )
    # Each copy of a flow row matches every stay once, and exactly one stay ends after the flow.
    copy_count = count_if(validity_period().ends_after(col("flow_end_time"))).over(
        latest_first_window
    )
    cumulative_changes = int_div(
        F.sum("change_count").over(latest_first_window), copy_count
    )
    nonempty_flows = flows.filter(flow_period().is_nonempty())
    stays = to_change_log(positions).changes_during(
        nonempty_flows, inclusive_period, depth
    )
    # This window and the slices' running total share a single shuffle by flow key.
    return _clip_to_stay(
        placement.shuffle(stays).withColumns(
            {
                "history_rank": cumulative_changes - col("change_count"),
                "history_age": F.max("valid_from").over(latest_first_window)
                - col("valid_from"),
            }
        )
    )


def newest_stays(flows: DataFrame, positions: DataFrame, depth: int) -> DataFrame:
    """Return the `ranked_stays` rows with rank below ``depth``, without partitioning by flow."""
    nonempty_flows = flows.filter(flow_period().is_nonempty())
    log = to_change_log(positions)
    return _clip_to_stay(
        join_recent_changes(
            log, nonempty_flows, "flow_end_time", depth, "flow_start_time"
        )
    )


def name_sub_flows(ranked: DataFrame) -> DataFrame:
    """Filter ranked stays to nonempty sub-flows and add ``sub_flow_id``."""
    return ranked.filter(sub_flow_period().is_nonempty()).withColumn(
        "sub_flow_id", lineage_id("flow_id", "history_rank")
    )


def cut_into_slices(
    sub_flows_df: DataFrame, grid: timedelta = HALF_HOUR, max_buckets: int | None = None
) -> DataFrame:
    """Split sub-flows at bucket boundaries and add prorated ``interval_bytes``."""
    return split_on_grid(sub_flows_df, sub_flow_period(), grid, max_buckets).withColumn(
        "interval_bytes", prorate("flow_bytes", interval().milliseconds(), "flow_ms")
    )


def name_slices(slices: DataFrame) -> DataFrame:
    """Add each slice's lineage id and event time (the flow's end time)."""
    return slices.withColumns(
        {
            "flow_interval": lineage_id("sub_flow_id", "bucket_index"),
            "rowtime": col("flow_end_time"),
        }
    )


def build_slice_table(
    sub_flows_df: DataFrame, grid: timedelta = HALF_HOUR, max_buckets: int | None = None
) -> DataFrame:
    """Build the slice table from the sub-flow table."""

    def build_slices(counted: DataFrame) -> DataFrame:
        """Shuffle before slicing, since sub-flow rows are fewer and narrower than slice rows."""
        return _with_running_totals(
            FLOW_PARTITIONER.shuffle(counted), grid, max_buckets
        )

    return _adjust_totals_per_copy(
        transform_with_duplicates(sub_flows_df, FLOW_KEY, build_slices)
    )


def sort_slices(slices: DataFrame) -> DataFrame:
    """Sort slices globally by event time, flow id and start time."""
    return slices.orderBy(*SLICE_ORDER)


def _transform_sub_flows(
    flows: DataFrame,
    positions: DataFrame,
    limits: Limits | None,
    rank_stays: Callable[[DataFrame, DataFrame, int | None], DataFrame],
    transform: Transform,
) -> DataFrame:
    """Build sub-flows and apply ``transform``. The result has ``copies`` and ``copy_index``."""

    def process_flows(
        counted: DataFrame, position_log: DataFrame = positions
    ) -> DataFrame:
        ranked = rank_stays(counted, position_log, limits and limits.max_positions)
        return transform(
            name_sub_flows(ranked.filter(limits.admit_stay()) if limits else ranked)
        )

    def process_skewed_flows(counted: DataFrame) -> DataFrame:
        user_ids = broadcast_if_small(counted.select("user_id").distinct())
        return process_flows(counted, positions.join(user_ids, "user_id", "left_semi"))

    valid_flows = flows.filter(col("user_id").isNotNull() & flow_period().is_nonempty())
    return transform_with_duplicates(
        valid_flows.select(*FLOWS.columns),
        FLOW_KEY,
        process_flows,
        process_skewed_flows,
    )


def _with_running_totals(
    counted: DataFrame,
    grid: timedelta,
    max_buckets: int | None,
    placement: HashPartitioner = FLOW_PARTITIONER,
) -> DataFrame:
    """Build slices with running totals across all deliveries of a flow.

    Each total includes every copy of the current slice.
    """
    running_window = (
        placement.window()
        .orderBy("interval_start_time", "flow_start_time", "flow_bytes")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        F.sum(limb * col("copies")).over(running_window).alias(name)
        for name, limb in zip(LIMBS, split_into_limbs("interval_bytes"))
    )
    base_columns = (name for name in SLICE_COLUMNS if name != "cumulative_bytes")
    slices = name_slices(cut_into_slices(counted, grid, max_buckets))
    return slices.select(*base_columns, *running_totals, "copies")


def _adjust_totals_per_copy(expanded_slices: DataFrame) -> DataFrame:
    """Compute the running total for each copy of a slice by subtracting later copies' bytes."""
    later_copies = col("copies") - 1 - col("copy_index")
    byte_limbs = zip(LIMBS, split_into_limbs(zeroifnull("interval_bytes")))
    adjusted_total = limbs_to_long(
        *(col(name) - later_copies * limb for name, limb in byte_limbs)
    )
    return expanded_slices.withColumn("cumulative_bytes", adjusted_total).select(
        *SLICE_COLUMNS
    )


def _clip_to_stay(flow_stays: DataFrame) -> DataFrame:
    period = flow_period()
    bounds = period.clip(validity_period()).named(
        "sub_flow_start_time", "sub_flow_end_time"
    )
    return flow_stays.withColumns(
        {**bounds, "flow_ms": period.milliseconds()}
    ).withColumnRenamed("bytes", "flow_bytes")
