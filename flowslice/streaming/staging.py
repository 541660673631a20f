"""Ingestion jobs for the live feeds: event-time staging and flow deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter

from flowslice.feeds import FLOWS, Feed
from flowslice.functions.clock import SECOND, duration_ms, epoch_seconds, floor_to_grid
from flowslice.session import materialize
from flowslice.sources.stored import StoredTable
from flowslice.streaming.events import rows_of
from flowslice.streaming.job import FeedJob

ARRIVAL_COUNTS_SCHEMA = (
    "feed string, bucket_start timestamp_ntz, on_time_rows bigint, late_rows bigint, "
    "max_delay_ms bigint"
)


class StagingJob(FeedJob):
    """Stages each feed's on-time rows and counts on-time and late rows per half hour.

    Late rows are counted regardless of delay, so the aggregation has no watermark. Its state is one
    row per feed and half hour, so a few state store partitions are enough at any input volume.
    """

    query_settings = {"spark.sql.shuffle.partitions": 4}

    def staged(self, feed: Feed) -> StoredTable:
        return self.table(
            f"staged_{feed.name}", f"rowtime timestamp_ntz, {feed.delivered_schema}"
        )

    @property
    def counts(self) -> StoredTable:
        return self.table("arrival_counts", ARRIVAL_COUNTS_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        events = self.stream.filter(col("rowtime").isNotNull())
        counts = events.groupBy(
            "feed", floor_to_grid("rowtime").alias("bucket_start")
        ).agg(
            count_if(~self.is_late).alias("on_time_rows"),
            count_if(self.is_late).alias("late_rows"),
            F.max(duration_ms("rowtime", "received_time")).alias("max_delay_ms"),
        )
        return {
            "staging": self.stream.writeStream.foreachBatch(self._stage),
            "counts": counts.writeStream.outputMode("complete").foreachBatch(
                self._publish
            ),
        }

    def result(self) -> DataFrame:
        return self.counts.read()

    def _stage(self, events: DataFrame, batch_id: int) -> None:
        for feed in self.feeds:
            on_time = events.filter(~self.is_late & (col("feed") == feed.name))
            self.staged(feed).append(on_time, batch_id)
        self.late_rows.append(events.filter(self.is_late), batch_id)

    def _publish(self, counts: DataFrame, _batch_id: int) -> None:
        self.counts.replace(counts)


class DeduplicationJob(FeedJob):
    """Deduplicates flows, appending the first on-time occurrence as soon as it is received.

    A streaming aggregation counts occurrences. Unlike ``dropDuplicates``, it combines duplicates
    before the shuffle and can keep the earliest received time. A record is new if the current
    micro-batch contains all of its occurrences so far.

    A count is evicted from state when the watermark passes the flow's end time. The query has two
    watermarks, on flow end time and on received time, and Spark uses the minimum. A future-dated
    flow therefore cannot cause records that are still on time to be evicted or dropped.
    """

    feeds = (FLOWS,)
    # Output does not wait for the watermark, so state eviction can wait until new data arrives.
    query_settings = {"spark.sql.streaming.noDataMicroBatches.enabled": False}

    @property
    def output(self) -> StoredTable:
        return self.table(
            "unique_flows", f"{FLOWS.schema}, first_received_time timestamp_ntz"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        on_time = self.stream.filter(~self.is_late)
        running_counts = (
            self._watermarked(on_time, "flow_end_time")
            .groupBy(*FLOWS.columns, "clock")
            .agg(count("*").alias("copies_so_far"))
        )
        incoming_flows = self._watermarked(rows_of(on_time, FLOWS), "received_time")
        updates = running_counts.unionByName(incoming_flows, allowMissingColumns=True)
        return {
            "copies": updates.writeStream.outputMode("update").foreachBatch(
                self._append_new
            ),
            "late": self.stream.filter(self.is_late).writeStream.foreachBatch(
                self.late_rows.append
            ),
        }

    def result(self) -> DataFrame:
        return self.output.read()

    def _watermarked(self, df: DataFrame, time_col: str) -> DataFrame:
        # Add a second: Spark drops rows at the watermark, but exactly the allowed delay is on time.
        delay_seconds = self.allowed_delay // SECOND + 1
        timestamp = timestamp_seconds(epoch_seconds(time_col))
        return df.withColumn("clock", timestamp).withWatermark(
            "clock", f"{delay_seconds} seconds"
        )

    def _append_new(self, updates: DataFrame, batch_id: int) -> None:
        records = updates.groupBy(*FLOWS.columns).agg(
            F.min("received_time").alias("first_received_time"),
            (count("received_time") == F.max("copies_so_far")).alias("is_new"),
        )
        # Spark commits state only if the batch is consumed, so materialize even if already appended.
        self.output.append(materialize(records.filter("is_new")), batch_id)
