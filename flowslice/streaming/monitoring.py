"""Live monitoring: usage alerts, handover rates and user counts per cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, window
from pyspark.sql.streaming import DataStreamWriter

from flowslice.feeds import POSITIONS
from flowslice.functions.clock import HOUR, date_of, shift_time
from flowslice.functions.columns import try_cast_long, to_decimal
from flowslice.plans.movement import get_handovers, get_latest_positions, to_change_log
from flowslice.session import materialize
from flowslice.streaming.events import rows_of
from flowslice.streaming.history import PositionHistory
from flowslice.streaming.job import FeedJob
from flowslice.streaming.lookups import one_position_per_user
from flowslice.streaming.settling import AppendingJob, Release

GIGABYTE = 1_000_000_000

DAILY_USAGE_SCHEMA = "user_id string, flow_end_time timestamp_ntz, bytes decimal(38,0)"
USER_COUNT_SCHEMA = "cell_id string, user_count bigint"


class UsageAlertJob(AppendingJob):
    """Appends one alert when a user's completed flows reach ``threshold`` bytes in a day."""

    output_name = "usage_alerts"
    output_schema = (
        "user_id string, usage_date date, alert_time timestamp_ntz, used_bytes bigint, "
        "cell_id string"
    )

    def __init__(
        self, stream: DataFrame, folder: str, threshold: int = GIGABYTE, **settings
    ):
        super().__init__(stream, folder, **settings)
        self.threshold = threshold
        self._usage_today = self.state_table("usage_today", DAILY_USAGE_SCHEMA)

    def answer(self, release: Release) -> DataFrame:
        """Compute alerts, keeping each user's partial-day usage in state as one aggregated flow."""
        flows = release.settled_flows().filter(
            col("user_id").isNotNull() & (col("bytes") > 0)
        )
        usage = (
            flows.select("user_id", "flow_end_time", to_decimal("bytes").alias("bytes"))
            .unionByName(release.carried(self._usage_today))
            .withColumn("usage_date", date_of("flow_end_time"))
        )
        self._usage_today.append(
            usage.filter(col("usage_date") == date_of(release.settled.end))
            .groupBy("user_id")
            .agg(
                F.max("flow_end_time").alias("flow_end_time"),
                F.sum("bytes").alias("bytes"),
            ),
            release.step,
        )
        daily_window = Window.partitionBy("user_id", "usage_date").orderBy("alert_time")
        used_bytes = col("used_bytes")
        alerts = materialize(
            usage.groupBy(
                "user_id", "usage_date", col("flow_end_time").alias("alert_time")
            )
            .agg(F.sum("bytes").alias("bytes"))
            .withColumn("used_bytes", F.sum("bytes").over(daily_window))
            .filter(
                (used_bytes >= self.threshold)
                & (used_bytes - col("bytes") < self.threshold)
            )
            .filter(release.settled.contains("alert_time"))
            .withColumn("used_bytes", try_cast_long(used_bytes))
        )
        return to_change_log(release.positions_of(alerts)).as_of(
            alerts, "alert_time", "left"
        )

    def remember(self, positions: DataFrame) -> DataFrame:
        return one_position_per_user(positions)


class HandoverRateJob(AppendingJob):
    """Appends entry and exit counts per cell for each finalized one-hour sliding window."""

    feeds = (POSITIONS,)
    output_name = "handover_rates"
    output_schema = "cell_id string, period_start timestamp_ntz, entry_count bigint, exit_count bigint"

    def answer(self, release: Release) -> DataFrame:
        open_periods = self.state_table("open_periods", self.output_schema)
        handovers = get_handovers(
            release.scan_positions_of(release.settled_positions())
        )
        endpoints = posexplode(array("from_cell_id", "to_cell_id")).alias(
            "entry_count", "cell_id"
        )
        counts = materialize(
            handovers.filter(release.settled.contains("handover_time"))
            .withColumn("period", window("handover_time", "1 hour", "30 minutes"))
            .select(col("period.start").alias("period_start"), endpoints)
            .withColumn("exit_count", 1 - col("entry_count"))
            .unionByName(release.carried(open_periods))
            .groupBy("cell_id", "period_start")
            .agg(
                F.sum("entry_count").alias("entry_count"),
                F.sum("exit_count").alias("exit_count"),
            )
        )
        is_closed = shift_time("period_start", 1, HOUR) <= release.settled.end
        open_periods.append(counts.filter(~is_closed), release.step)
        return counts.filter(is_closed)

    def remember(self, positions: DataFrame) -> DataFrame:
        return one_position_per_user(positions)


class CellPopulationJob(FeedJob):
    """Maintains ``current_positions`` and the per-cell user counts in ``cell_population``.

    The latest position by event time is used regardless of delivery order, so no row is dropped as
    late. Each micro-batch looks up its users' previous positions, adjusts the counts of their old
    and new cells, and appends the position updates.
    """

    feeds = (POSITIONS,)

    def __init__(self, stream: DataFrame, folder: str, **settings):
        super().__init__(stream, folder, **settings)
        self.head_counts = self.table("cell_population", USER_COUNT_SCHEMA)
        self._counts_by_step = self.table("_state/head_counts", USER_COUNT_SCHEMA)
        self._positions = PositionHistory(self.spark, folder, "current_positions")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "positions": rows_of(self.stream, POSITIONS).writeStream.foreachBatch(
                self._upsert
            )
        }

    def current_positions(self) -> DataFrame:
        last_batch_id = max(map(int, self._counts_by_step.batches()), default=None)
        return get_latest_positions(self._positions.read(last_batch_id))

    def result(self) -> DataFrame:
        """Return each cell's user count and the oldest and newest arrival times of its users."""
        counts = self.head_counts.read()
        positions = self.current_positions()
        return (
            counts.unionByName(positions, allowMissingColumns=True)
            .groupBy("cell_id")
            .agg(
                F.sum("user_count").alias("user_count"),
                F.min("arrival_time").alias("oldest_arrival_time"),
                F.max("arrival_time").alias("newest_arrival_time"),
            )
        )

    def _upsert(self, positions: DataFrame, batch_id: int) -> None:
        previous_batch_id = batch_id - 1 if batch_id else None
        updates = materialize(
            one_position_per_user(positions.filter(col("user_id").isNotNull()))
        )
        self._positions.add(
            updates, one_position_per_user, batch_id, after=previous_batch_id
        )
        existing = materialize(self._positions.read(previous_batch_id, users=updates))
        counts = (
            self._counts_by_step.read_batches([previous_batch_id] if batch_id else [])
            .union(get_latest_positions(existing).select("cell_id", lit(-1)))
            .union(
                get_latest_positions(existing.unionByName(updates)).select(
                    "cell_id", lit(1)
                )
            )
            .groupBy("cell_id")
            .agg(F.sum("user_count").alias("user_count"))
        )
        self._counts_by_step.append(counts.filter(col("user_count") > 0), batch_id)
        self.head_counts.replace(self._counts_by_step.read_batches([batch_id]))
