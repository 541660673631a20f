"""As-of lookups of user positions and of the position history retained by the live job."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from flowslice.feeds import FLOW_KEY, FLOWS
from flowslice.functions.clock import DAY, duration_ms
from flowslice.operators import history
from flowslice.operators.history import HistoryColumns
from flowslice.operators.timeline import join_recent_changes
from flowslice.plans.attribution import LIVE_LIMITS, Limits
from flowslice.plans.movement import to_change_log


def history_columns(limits: Limits = LIVE_LIMITS) -> HistoryColumns:
    return HistoryColumns(
        value_prefix="cell", time_prefix="artm", depth=limits.max_positions
    )


def position_at_flow_end(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each flow to its user's position as of its end, with no age limit, adding ``age_ms``."""
    flow_records = flows.select(*FLOWS.columns)
    matched = join_recent_changes(
        to_change_log(positions), flow_records, "flow_end_time", depth=1
    )
    return matched.select(
        *FLOWS.columns,
        "cell_id",
        col("valid_from").alias("arrival_time"),
        duration_ms("valid_from", "flow_end_time").alias("age_ms"),
    )


def flow_endpoints(
    flows: DataFrame, positions: DataFrame, tolerance: timedelta = DAY
) -> DataFrame:
    """Add each flow's start and end cells, or null where no position is within ``tolerance``."""
    time_cols_by_prefix = {"start_": "flow_start_time", "end_": "flow_end_time"}
    return (
        to_change_log(positions)
        .as_of_each(flows, time_cols_by_prefix, "left", tolerance)
        .select(
            *FLOWS.columns,
            "start_cell_id",
            col("start_valid_from").alias("start_arrival_time"),
            "end_cell_id",
            col("end_valid_from").alias("end_arrival_time"),
        )
    )


def position_history(positions: DataFrame, limits: Limits = LIVE_LIMITS) -> DataFrame:
    """Add the user's previous cells (``cell_NN``) and arrivals (``artm_NN``) to each position."""
    return history.lag_history(
        to_change_log(positions), history_columns(limits), limits.history
    )


def recent_positions(positions: DataFrame, limits: Limits = LIVE_LIMITS) -> DataFrame:
    """Return the positions still within ``limits`` for flows ending after the latest position."""
    return history.get_latest_changes(
        to_change_log(positions), limits.max_positions, limits.history
    )


def history_at_flow_end(
    flows: DataFrame, positions: DataFrame, limits: Limits = LIVE_LIMITS
) -> DataFrame:
    """Return the ranked, unclipped stays available to bounded attribution for each flow."""
    return history.history_as_of(
        to_change_log(positions),
        flows.select(*FLOW_KEY),
        "flow_end_time",
        limits.max_positions,
        limits.history,
    ).select(
        *FLOW_KEY,
        "history_rank",
        "cell_id",
        col("arrival_time").alias("cell_arrival_time"),
        least("next_time", "flow_end_time").alias("cell_departure_time"),
    )
