"""Update the stored slices with late-arriving positions and flows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from flowslice.feeds import FLOWS
from flowslice.functions.clock import timestamp_ntz_lit
from flowslice.jobs.tables import SliceTable, with_end_date
from flowslice.operators.lookup import fits_broadcast, lookup
from flowslice.session import materialize_as_table
from flowslice.sources.stored import StoredTable

CHANGES_SCHEMA = (
    "user_id string, flow_id string, flow_end_time timestamp_ntz, cell_id string, "
    "interval_start_time timestamp_ntz, interval_end_time timestamp_ntz, interval_bytes bigint, "
    "row_change bigint"
)


def recompute_affected_slices(
    flows: DataFrame,
    positions: DataFrame,
    late_flows: DataFrame,
    late_positions: DataFrame,
    output: str,
    merge_id: str,
) -> DataFrame:
    """Replace the slices that late-arriving rows can affect and return the changes.

    ``flows`` and ``positions`` are the complete feeds, including late rows. A late row can only
    affect the same user's flows that end at or after its event time. Only those are recomputed,
    using the table's stored grid and limits, and only their date partitions are rewritten.

    Changes are written to ``slice_changes`` under ``merge_id`` before the slices are replaced, so
    a failure between the two writes loses no data. ``row_change`` is a slice's row count after the
    merge minus its row count before.
    """
    spark = flows.sparkSession
    slice_table = SliceTable(spark, output)
    changes_table = StoredTable(spark, output, "slice_changes", CHANGES_SCHEMA)
    label = f"merge-{merge_id}"
    slice_table.recover()
    if not slice_table.has_applied(label):
        user_cutoffs = materialize_as_table(
            _get_earliest_affected_times(late_flows, late_positions)
        )
        if fits_broadcast(user_cutoffs):
            user_cutoffs = broadcast(user_cutoffs)
        is_stale = coalesce(col("flow_end_time") >= col("stale_from"), lit(False))
        # The global cutoff is pushed down to the scan, so older flows are not read or shuffled.
        global_cutoff = user_cutoffs.agg(F.min("stale_from")).first()[0] or datetime.max
        recent_flows = flows.filter(
            col("flow_end_time") >= timestamp_ntz_lit(global_cutoff)
        )
        stale_flows = lookup(recent_flows, user_cutoffs, ["user_id"]).filter(is_stale)
        affected_flows = materialize_as_table(stale_flows.select(*FLOWS.columns))
        affected_positions = lookup(positions, user_cutoffs, ["user_id"], "left_semi")
        new_slices = materialize_as_table(
            slice_table.slicing().apply(affected_flows, affected_positions)
        )

        # Derive dates from the flows: under limits, a late position can remove all of a flow's slices.
        dates = slice_table.partitions_of(with_end_date(affected_flows))
        old_slices = lookup(
            slice_table.read_partitions(dates), user_cutoffs, ["user_id"], "left"
        )
        changes_table.append(
            _diff_rows(
                old_slices.filter(is_stale), new_slices, changes_table.columns[:-1]
            ),
            merge_id,
        )
        merged = old_slices.filter(~is_stale).drop("stale_from").unionByName(new_slices)
        slice_table.replace_partitions(merged, dates, [label])
    return changes_table.read_batches([merge_id])


def _get_earliest_affected_times(
    late_flows: DataFrame, late_positions: DataFrame
) -> DataFrame:
    events = late_flows.select(
        "user_id", col("flow_end_time").alias("time")
    ).unionByName(late_positions.select("user_id", col("arrival_time").alias("time")))
    return events.groupBy("user_id").agg(F.min("time").alias("stale_from"))


def _diff_rows(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    deltas = before.select(*columns, lit(-1).alias("sign")).unionByName(
        after.select(*columns, lit(1).alias("sign"))
    )
    net_changes = deltas.groupBy(*columns).agg(F.sum("sign").alias("row_change"))
    return net_changes.filter(col("row_change") != 0)
