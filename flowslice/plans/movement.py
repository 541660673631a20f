"""Views of the position log: stays, visits and handovers.

Each user's positions are ordered by arrival time, then cell, nulls first. Positions with a null
``user_id`` are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from flowslice.functions.clock import duration_ms
from flowslice.functions.periods import Period
from flowslice.operators import ordered
from flowslice.operators.change_log import ChangeLog
from flowslice.operators.history import get_change_blocks, number_changes
from flowslice.operators.ordered import WindowMeasure, scan
from flowslice.operators.timeline import find_transitions

POSITION_ORDER = ["arrival_time", "cell_id"]


def to_change_log(positions: DataFrame) -> ChangeLog:
    return ChangeLog(positions, key="user_id", time="arrival_time", value="cell_id")


def stay_period() -> Period:
    return Period("arrival_time", "departure_time")


def get_latest_positions(positions: DataFrame) -> DataFrame:
    """Return the latest cell and arrival time for each user."""
    return (
        to_change_log(positions).latest().select("user_id", "cell_id", "arrival_time")
    )


def get_stays(positions: DataFrame) -> DataFrame:
    """Return one numbered stay per position, ending at the user's next position.

    Each user's last stay is open-ended.
    """
    return number_changes(to_change_log(positions)).select(
        "user_id",
        col("change_no").alias("stay_no"),
        "cell_id",
        "arrival_time",
        col("next_time").alias("departure_time"),
        duration_ms("arrival_time", "next_time").alias("stay_ms"),
    )


def get_nonempty_stays(positions: DataFrame) -> DataFrame:
    """Return stays with a positive duration, the only ones needed for presence metrics."""
    return (
        to_change_log(positions)
        .periods()
        .select(
            "user_id",
            "cell_id",
            col("valid_from").alias("arrival_time"),
            col("valid_to").alias("departure_time"),
        )
    )


def get_observed_stays(positions: DataFrame) -> DataFrame:
    """Return nonempty stays in non-null cells, closing open stays at the log's last timestamp."""
    log_end = positions.agg(F.max("arrival_time")).scalar()
    return (
        get_nonempty_stays(positions)
        .withColumn("departure_time", coalesce("departure_time", log_end))
        .filter(col("cell_id").isNotNull() & stay_period().is_nonempty())
    )


def get_handovers(positions: DataFrame) -> DataFrame:
    """Return each user's transitions between non-null cells, timestamped at the second arrival."""
    return find_transitions(to_change_log(positions)).select(
        "user_id",
        col("previous_value").alias("from_cell_id"),
        col("cell_id").alias("to_cell_id"),
        col("previous_time").alias("from_arrival_time"),
        col("arrival_time").alias("handover_time"),
    )


def count_handovers(positions: DataFrame) -> DataFrame:
    """Count handovers per ordered pair of cells, giving the edges of the handover graph."""
    by_cell_pair = get_handovers(positions).groupBy("from_cell_id", "to_cell_id")
    return by_cell_pair.agg(count("*").alias("handover_count"))


def get_visits(positions: DataFrame) -> DataFrame:
    """Merge consecutive positions in the same cell into visits, with the previous and next cells.

    A null ``cell_id`` is treated as its own cell. A user's last visit has a null ``exit_time``.
    """
    reports = _scan_positions(
        positions,
        after=ordered.lead_struct(*POSITION_ORDER),
        reports_before=ordered.preceding_sum("copies"),
        first_arrival=ordered.preceding_min("arrival_time"),
    )
    last_reports = reports.filter(
        col("after").isNull() | ~col("after.cell_id").eqNullSafe(col("cell_id"))
    ).withColumns(
        {
            "exit_time": col("after.arrival_time"),
            "reports": col("reports_before") + col("copies"),
        }
    )
    return scan(
        last_reports,
        "user_id",
        POSITION_ORDER,
        before=ordered.lag_struct("cell_id", "exit_time"),
        counted=ordered.lag_struct("reports"),
        visits_before=ordered.preceding_sum(lit(1)),
    ).select(
        "user_id",
        (col("visits_before") + 1).alias("visit_no"),
        "cell_id",
        coalesce("before.exit_time", "first_arrival", "arrival_time").alias(
            "entry_time"
        ),
        "exit_time",
        (col("reports") - zeroifnull("counted.reports")).alias("report_count"),
        col("before.cell_id").alias("previous_cell_id"),
        col("after.cell_id").alias("next_cell_id"),
    )


def _scan_positions(positions: DataFrame, **measures: WindowMeasure) -> DataFrame:
    change_blocks = get_change_blocks(to_change_log(positions))
    return scan(change_blocks, "user_id", POSITION_ORDER, **measures)
