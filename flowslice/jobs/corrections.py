"""Maintain the latest record for each flow, handling duplicates and corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from flowslice.feeds import FLOW_KEY, FLOWS
from flowslice.functions.clock import date_of
from flowslice.jobs.tables import with_end_date
from flowslice.sources.stored import PartitionedTable

CURRENT_FLOWS_SCHEMA = (
    "user_id string, flow_id string, flow_end_time timestamp_ntz, flow_start_time timestamp_ntz, "
    "bytes bigint, received_time timestamp_ntz, delivery_count bigint, end_date date"
)

# Deduplication order: keep the record with the highest values, comparing columns left to right.
PRECEDENCE = ["received_time", "bytes", "flow_start_time"]


class CurrentFlows:
    """Manages the ``current_flows`` table and the ``unidentified_flows`` quarantine table.

    A load is all the rows received on one date. Loads may be applied in any order and grouping.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = PartitionedTable(
            spark, output, "current_flows", CURRENT_FLOWS_SCHEMA
        )
        self.quarantine = PartitionedTable(
            spark,
            output,
            "unidentified_flows",
            f"{FLOWS.delivered_schema}, load_date date",
        )

    def load_dates(self, flows: DataFrame) -> list[date]:
        return self.quarantine.partitions_of(_with_load_date(flows))

    def upsert(self, flows: DataFrame, load_dates: list[date]) -> None:
        """Upsert the flows for ``load_dates`` in one commit, skipping loads already applied."""
        self.table.recover()
        new_dates = [
            day for day in load_dates if not self.table.has_applied(_load_label(day))
        ]
        if not new_dates:
            return
        new_flows = _with_load_date(flows).filter(col("load_date").isin(new_dates))
        has_ids = col("user_id").isNotNull() & col("flow_id").isNotNull()
        self.quarantine.replace_partitions(new_flows.filter(~has_ids), new_dates)

        updates = with_end_date(new_flows.filter(has_ids)).withColumn(
            "delivery_count", lit(1)
        )
        end_dates = self.table.partitions_of(updates)
        merged = (
            self.table.read_partitions(end_dates)
            .unionByName(updates.select(*self.table.columns))
            .groupBy(*FLOW_KEY, "end_date")
            .agg(
                F.max(struct(*PRECEDENCE)).alias("winner"),
                F.sum("delivery_count").alias("delivery_count"),
            )
            .select("*", "winner.*")
        )
        self.table.replace_partitions(
            merged, end_dates, labels=map(_load_label, new_dates)
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("end_date")


def _with_load_date(flows: DataFrame) -> DataFrame:
    return flows.withColumn("load_date", date_of("received_time"))


def _load_label(load_date: date) -> str:
    return f"load-{load_date}"
