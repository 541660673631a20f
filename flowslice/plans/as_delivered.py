"""Point-in-time attribution: each flow uses only the positions available when it was received."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from flowslice.feeds import FLOW_KEY, FLOWS, flow_period
from flowslice.functions.clock import (
    DAY,
    TICK,
    bucket_number,
    timestamp_ntz_lit,
    shift_time,
)
from flowslice.functions.columns import try_cast_long, to_decimal
from flowslice.functions.periods import Period
from flowslice.operators.bins import (
    QUERY_MASK,
    DAY_NUMBER,
    build_query_masks,
    explode_by_day,
    day_bitmask,
)
from flowslice.operators.copies import transform_with_duplicates, collapse_duplicates
from flowslice.operators.grid import fan_out
from flowslice.operators.ordered import (
    BLOCK,
    UNSPLIT_BLOCK,
    lead_struct,
    is_split_key,
    scan,
    with_time_blocks,
)
from flowslice.operators.overlap import overlap_join
from flowslice.plans import attribution
from flowslice.plans.attribution import FLOW_PARTITIONER, LIVE_LIMITS, Limits
from flowslice.session import materialize_as_table

FLOW_ROW_COLUMNS = [
    *FLOW_PARTITIONER.key,
    "flow_start_time",
    "flow_bytes",
    "received_time",
]
REPORT_ORDER = ["arrival_time", "cell_id", "known_from"]
DELIVERED_SLICE_COLUMNS = [*attribution.SLICE_COLUMNS, "received_time"]


def attribute_as_delivered(
    flows: DataFrame, positions: DataFrame, limits: Limits = LIVE_LIMITS
) -> DataFrame:
    """Slice each flow row independently, within ``limits``, as of its ``received_time``."""
    valid_flows = flows.filter(col("user_id").isNotNull() & flow_period().is_nonempty())
    with_successors = _with_successor_times(positions, limits.max_positions)
    reports = materialize_as_table(_prune_unused_reports(with_successors, valid_flows))
    return transform_with_duplicates(
        valid_flows.select(*FLOWS.columns, "received_time"),
        FLOW_KEY,
        lambda counted_flows: _build_slices(counted_flows, reports, limits),
    ).select(*DELIVERED_SLICE_COLUMNS)


def _build_slices(flows: DataFrame, reports: DataFrame, limits: Limits) -> DataFrame:
    """Build slices once per distinct flow row, then repeat them for each duplicate (``twins``)."""
    latest_first_window = Window.partitionBy(*FLOW_ROW_COLUMNS).orderBy(
        *map(desc, REPORT_ORDER)
    )
    running_window = latest_first_window.rowsBetween(Window.unboundedPreceding, 0)
    stay = Period("arrival_time", lag("arrival_time").over(latest_first_window))
    ranked = FLOW_PARTITIONER.shuffle(
        _join_visible_positions(flows, reports)
    ).withColumns(
        {
            "history_rank": F.sum("reports").over(running_window) - col("reports"),
            "history_age": F.max("arrival_time").over(running_window)
            - col("arrival_time"),
            "flow_ms": flow_period().milliseconds(),
            **flow_period()
            .clip(stay)
            .named("sub_flow_start_time", "sub_flow_end_time"),
        }
    )
    flow_window = Window.partitionBy(*FLOW_ROW_COLUMNS).orderBy("interval_start_time")
    return (
        ranked.filter(limits.admit_stay())
        .transform(attribution.name_sub_flows)
        .transform(attribution.cut_into_slices, max_buckets=limits.max_buckets)
        .transform(attribution.name_slices)
        .withColumn(
            "cumulative_bytes",
            try_cast_long(F.sum(to_decimal("interval_bytes")).over(flow_window)),
        )
        .select(*DELIVERED_SLICE_COLUMNS, "copies", "twins")
        .transform(fan_out, col("twins"), "_twin")
        .drop("twins", "_twin")
    )


def _join_visible_positions(flows: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each distinct flow row to the candidate positions visible at its ``received_time``.

    A position is irrelevant if a later visible position arrives by the flow's start, or if enough
    arrive by its end to fill the history limit. Excluding these keeps the candidate set small,
    even for hot users.
    """
    lookup_period = _lookup_period()
    min_start, max_end = flows.agg(
        F.min(lookup_period.start), F.max(lookup_period.end)
    ).first()
    distinct_flows = flows.groupBy(*flows.columns).agg(count("*").alias("twins"))
    candidates = overlap_join(
        distinct_flows.withColumnRenamed("bytes", "flow_bytes"),
        reports,
        "user_id",
        lookup_period,
        Period("arrival_time", shift_time(_superseded_at(), 1, TICK)),
        within=Period(
            timestamp_ntz_lit(min_start or datetime.min),
            timestamp_ntz_lit(max_end or datetime.min),
        ),
        left_starts=flows.select("user_id", "flow_start_time"),
    )
    return candidates.filter(
        (col("known_from") <= col("received_time"))
        & ~(
            _is_at_or_before("next_arrival", "flow_start_time")
            & _is_at_or_before("next_known_from", "received_time")
        )
        & ~_is_at_or_before("replaced_at", "flow_start_time")
        & ~_is_at_or_before("buried_at", "flow_end_time")
    )


def _lookup_period() -> Period:
    """Return a flow's lookup period, which starts at ``received_time`` if that precedes the flow."""
    return Period(
        least("flow_start_time", "received_time"), shift_time("flow_end_time", 1, TICK)
    )


def _superseded_at() -> Column:
    """Return the latest lookup start time for which the report may still be needed."""
    return least("replaced_at", greatest("next_arrival", "next_known_from"))


def _prune_unused_reports(reports: DataFrame, flows: DataFrame) -> DataFrame:
    """Drop non-hot users' reports that are superseded the same day and overlap no lookup period."""
    daily_masks = build_query_masks(
        explode_by_day(flows, _lookup_period()), "user_id", _lookup_period()
    )
    masks_by_day = map_from_entries(collect_list(struct(DAY_NUMBER, QUERY_MASK))).alias(
        QUERY_MASK
    )
    user_masks = (
        daily_masks.groupBy("user_id")
        .agg(masks_by_day)
        .withColumn(BLOCK, lit(UNSPLIT_BLOCK))
    )
    spans_days = ~bucket_number(_superseded_at(), DAY).eqNullSafe(col(DAY_NUMBER))
    validity_mask = day_bitmask(Period("arrival_time", _superseded_at()))
    overlaps_lookup = (
        validity_mask.bitwiseAND(try_element_at(QUERY_MASK, DAY_NUMBER)) != 0
    )
    # The reports are already partitioned and sorted as a sort-merge join requires.
    return (
        reports.join(
            materialize_as_table(user_masks).hint("merge"), ["user_id", BLOCK], "left"
        )
        .withColumn(DAY_NUMBER, bucket_number("arrival_time", DAY))
        .filter(is_split_key() | spans_days | overlaps_lookup)
        .drop(BLOCK, DAY_NUMBER, QUERY_MASK)
    )


def _is_at_or_before(time_col: str, cutoff_col: str) -> Column:
    return coalesce(col(time_col) <= col(cutoff_col), lit(False))


def _with_successor_times(positions: DataFrame, depth: int) -> DataFrame:
    """Return position reports with the times at which later reports supersede them.

    Whenever a report is visible, so is a later one arriving at ``replaced_at``, as are ``depth``
    later ones arriving by ``buried_at``. If the immediate successor is received after this report,
    its times are stored in ``next_arrival`` and ``next_known_from``. Nulls only produce extra join
    candidates, so lookahead past the next report is limited to hot users, within each delivery.
    """
    user_reports = positions.filter(col("user_id").isNotNull()).select(
        "user_id", "arrival_time", "cell_id", col("received_time").alias("known_from")
    )
    with_blocks = with_time_blocks(
        user_reports, "user_id", "arrival_time", sized_by=user_reports
    )
    delivery_window = Window.partitionBy("known_from", "user_id", BLOCK).orderBy(
        *REPORT_ORDER
    )
    hot_reports = collapse_duplicates(with_blocks.filter(is_split_key())).withColumns(
        {
            "replaced_at": lead("arrival_time").over(delivery_window),
            "buried_at": lead("arrival_time", depth).over(delivery_window),
        }
    )
    unsplit_reports = with_blocks.filter(~is_split_key()).selectExpr(
        "*", "1L AS copies"
    )
    reports = unsplit_reports.unionByName(hot_reports, allowMissingColumns=True)
    with_next = scan(
        reports, "user_id", REPORT_ORDER, next=lead_struct("arrival_time", "known_from")
    )
    next_arrival = col("next.arrival_time")
    next_received_later = expr("next.known_from > known_from")
    return with_next.select(
        *with_blocks.columns,
        col("copies").alias("reports"),
        least("replaced_at", when(~next_received_later, next_arrival)).alias(
            "replaced_at"
        ),
        "buried_at",
        when(next_received_later, next_arrival).alias("next_arrival"),
        when(next_received_later, col("next.known_from")).alias("next_known_from"),
    )
