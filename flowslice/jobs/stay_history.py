"""Incrementally maintain the stays table from position loads that may arrive out of order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from flowslice.functions.clock import date_of, timestamp_ntz_lit
from flowslice.operators.lookup import lookup
from flowslice.operators.ordered import (
    lead_struct,
    is_split_key,
    scan,
    with_time_blocks,
)
from flowslice.plans.movement import POSITION_ORDER
from flowslice.session import materialize
from flowslice.sources.stored import PartitionedTable

POSITION_KEY = ["user_id", *POSITION_ORDER]
STAYS_SCHEMA = (
    "user_id string, arrival_time timestamp_ntz, cell_id string, departure_time timestamp_ntz, "
    "inserted_by string, changed_by string, arrival_date date"
)


class StayHistory:
    """The ``stays`` table: one row per distinct position, with load IDs as audit columns."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = PartitionedTable(spark, output, "stays", STAYS_SCHEMA)

    def merge(self, positions: DataFrame, load_id: str) -> None:
        """Insert the load's new positions, closing or splitting the stays they fall in.

        Only date partitions with new or changed stays are rewritten, so replaying a load writes
        nothing.
        """
        self.table.recover()
        incoming = positions.filter(col("user_id").isNotNull()).select(*POSITION_KEY)
        load_starts = incoming.groupBy("user_id").agg(
            F.min("arrival_time").alias("load_start")
        )
        existing = lookup(self.table.read(), load_starts, ["user_id"], "left")
        is_affected = col("load_start").isNotNull() & _ends_at_or_after(
            col("load_start")
        )
        # The global lower bound is pushed below the join, so older stays are not shuffled.
        min_arrival = incoming.agg(F.min("arrival_time")).first()[0] or datetime.max
        affected = existing.filter(
            _ends_at_or_after(timestamp_ntz_lit(min_arrival)) & is_affected
        )
        merged = materialize(_merge_stays(affected, incoming, load_id))
        dates = self.table.partitions_of(merged.filter("is_changed"))
        if dates:
            stays = existing.filter(~is_affected).unionByName(
                merged, allowMissingColumns=True
            )
            self.table.replace_partitions(
                stays.filter(col("arrival_date").isin(dates)), dates
            )

    def read(self, load_id: str) -> DataFrame:
        """Return all stays with the ``merge_action`` applied by the latest load, ``load_id``."""
        action = (
            when(col("inserted_by") == load_id, "inserted")
            .when(col("changed_by") == load_id, "updated")
            .otherwise("unchanged")
        )
        stays = self.table.read().withColumn("merge_action", action)
        return stays.select(*POSITION_KEY, "departure_time", "merge_action")


def _ends_at_or_after(time: Column) -> Column:
    return col("departure_time").isNull() | (col("departure_time") >= time)


def _merge_stays(stays: DataFrame, incoming: DataFrame, load_id: str) -> DataFrame:
    """Merge existing stays with incoming positions, ending each stay at the user's next arrival.

    Deduplication keeps the last row per position, which is the existing row if there is one. Only
    skewed users are deduplicated before the scan.
    """
    combined = stays.select(
        *POSITION_KEY,
        struct("departure_time", "inserted_by", "changed_by").alias("stored"),
    ).unionByName(incoming, allowMissingColumns=True)
    with_blocks = with_time_blocks(
        combined, "user_id", "arrival_time", sized_by=combined
    )
    rows = with_blocks.filter(~is_split_key()).union(
        with_blocks.filter(is_split_key()).distinct()
    )
    with_next = scan(
        rows, "user_id", [*POSITION_ORDER, "stored"], after=lead_struct(*POSITION_ORDER)
    ).filter(~col("after").eqNullSafe(struct(*POSITION_ORDER)))
    departure = col("after.arrival_time")
    is_changed = col("stored").isNull() | ~departure.eqNullSafe(
        col("stored.departure_time")
    )
    return with_next.select(
        *POSITION_KEY,
        departure.alias("departure_time"),
        coalesce("stored.inserted_by", lit(load_id)).alias("inserted_by"),
        when(is_changed, load_id)
        .otherwise(col("stored.changed_by"))
        .alias("changed_by"),
        date_of("arrival_time").alias("arrival_date"),
        is_changed.alias("is_changed"),
    )
