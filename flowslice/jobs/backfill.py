"""Backfill the stored slices for a date range, resuming where an earlier run stopped."""

import logging
from datetime import date, datetime, time
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from flowslice.functions.clock import DAY, TICK, timestamp_ntz_lit
from flowslice.functions.columns import narrow_totals, decimal_sum
from flowslice.functions.periods import Period
from flowslice.jobs.tables import SliceTable, Slicing, with_end_date
from flowslice.plans.movement import get_latest_positions
from flowslice.session import materialize

log = logging.getLogger(__name__)

LABEL_PREFIX = "backfill-"


def backfill_slices(
    flows: DataFrame,
    positions: DataFrame,
    output: str,
    first_date: date,
    last_date: date,
    days_per_pass: int = 1,
    redo: bool = False,
    slicing: Slicing | None = None,
) -> list[date]:
    """Write slices for flows ending in the inclusive date range and return the dates processed.

    A date is marked complete when its partition is committed, and later runs skip it unless
    ``redo`` is set. A larger ``days_per_pass`` reduces overhead but loses more work if interrupted.
    Dates without flows need no attribution pass. ``slicing`` configures a new table; an existing
    table uses its stored configuration.
    """
    table = SliceTable(flows.sparkSession, output)
    table.recover()
    slicing = table.slicing(slicing)
    completed_dates = set() if redo else _get_completed_dates(table)
    pending_dates = [
        day for day in _date_range(first_date, last_date) if day not in completed_dates
    ]
    if not pending_dates:
        return []
    flow_dates = set(
        table.partitions_of(
            _filter_by_end_date(flows, pending_dates[0], pending_dates[-1])
        )
    )
    if empty_dates := [day for day in pending_dates if day not in flow_dates]:
        existing_partitions = set(table.path.children())
        stale_dates = [
            day for day in empty_dates if f"end_date={day}" in existing_partitions
        ]
        table.replace_partitions(None, stale_dates, _completion_labels(empty_dates))
    nonempty_dates = [day for day in pending_dates if day in flow_dates]
    position_cursor = _PositionCursor(positions)
    for offset in range(0, len(nonempty_dates), days_per_pass):
        dates = nonempty_dates[offset : offset + days_per_pass]
        batch_flows = _filter_by_end_date(flows, dates[0], dates[-1]).filter(
            col("end_date").isin(dates)
        )
        slices = slicing.apply(batch_flows, position_cursor.needed_by(batch_flows))
        table.replace_partitions(slices, dates, _completion_labels(dates))
        log.info("slices from %s through %s are complete", dates[0], dates[-1])
    return pending_dates


def daily_summary(flows: DataFrame, slices: DataFrame) -> DataFrame:
    """Return flow counts, slice counts and attributed bytes for each end date."""
    flow_counts = (
        with_end_date(flows).groupBy("end_date").agg(count("*").alias("flow_count"))
    )
    # A user's last stay is open-ended, so each sliced flow has exactly one slice that ends with it.
    is_last_slice = col("interval_end_time") == col("flow_end_time")
    slice_stats = (
        with_end_date(slices)
        .groupBy("end_date")
        .agg(
            count_if(is_last_slice).alias("sliced_flow_count"),
            count("*").alias("slice_count"),
            decimal_sum("interval_bytes").alias("attributed_bytes"),
        )
    )
    return narrow_totals(flow_counts.join(slice_stats, "end_date", "left").fillna(0))


def _date_range(first_date: date, last_date: date) -> list[date]:
    return [
        first_date + DAY * offset for offset in range((last_date - first_date).days + 1)
    ]


def _completion_labels(dates: list[date]) -> list[str]:
    """Return one completion label for each range of consecutive dates."""
    grouped = groupby(
        enumerate(dates), key=lambda entry: entry[1].toordinal() - entry[0]
    )
    date_ranges = ([day for _, day in group] for _, group in grouped)
    return [
        f"{LABEL_PREFIX}{date_range[0]}_{date_range[-1]}" for date_range in date_ranges
    ]


def _get_completed_dates(table: SliceTable) -> set[date]:
    completed_dates = set()
    for label in table.applied_labels():
        if label.startswith(LABEL_PREFIX):
            bounds = [
                date.fromisoformat(bound)
                for bound in label.removeprefix(LABEL_PREFIX).split("_")
            ]
            completed_dates.update(_date_range(bounds[0], bounds[-1]))
    return completed_dates


def _filter_by_end_date(
    flows: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Filter to a date range on the raw ``flow_end_time`` column to allow predicate pushdown."""
    start = datetime.combine(first_date, time.min)
    end = datetime.combine(last_date, time.max)
    return with_end_date(
        flows.filter(
            col("flow_end_time").between(
                timestamp_ntz_lit(start), timestamp_ntz_lit(end)
            )
        )
    )


class _PositionCursor:
    """Reads the position log incrementally, caching each user's latest position before the cursor.

    This avoids rescanning the full history on each consecutive pass.
    """

    def __init__(self, positions: DataFrame):
        self._log = positions.select("user_id", "cell_id", "arrival_time")
        self._rewind()

    def needed_by(self, flows: DataFrame) -> DataFrame:
        """Return positions in the flows' time range, plus each user's latest prior position."""
        start, end = flows.agg(F.min("flow_start_time"), F.max("flow_end_time")).first()
        if start is None:
            return self._log.limit(0)
        if start < self._time:
            self._rewind()
        self._latest = materialize(get_latest_positions(self._until(start)))
        self._time = start
        return self._until(end + TICK)

    def _until(self, end: datetime) -> DataFrame:
        in_range = Period(
            timestamp_ntz_lit(self._time), timestamp_ntz_lit(end)
        ).contains("arrival_time")
        return self._latest.unionByName(self._log.filter(in_range))

    def _rewind(self) -> None:
        self._time, self._latest = datetime.min, self._log.limit(0)
