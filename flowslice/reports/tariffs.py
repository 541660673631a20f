"""Traffic attribution across two change logs: user positions and tariffs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flowslice.functions.clock import date_of, timestamp_ntz_lit
from flowslice.functions.columns import try_cast_long, decimal_sum
from flowslice.operators.change_log import ChangeLog, validity_period
from flowslice.operators.grid import interval
from flowslice.plans.attribution import (
    cut_into_slices,
    split_flows_by_cell,
    sub_flow_period,
)
from flowslice.session import materialize


def traffic_by_tariff(
    flows: DataFrame, positions: DataFrame, tariff_changes: DataFrame
) -> DataFrame:
    """Return daily traffic volume per cell and tariff.

    Flows are split at position changes, tariff changes and half-hour boundaries.
    """
    period_cols = ["sub_flow_start_time", "sub_flow_end_time"]
    sub_flows = materialize(
        split_flows_by_cell(flows, positions).select(
            "user_id", "cell_id", "flow_bytes", "flow_ms", *period_cols
        )
    )
    tariff_segments = (
        _build_tariff_log(tariff_changes, users=flows)
        .during(sub_flows, sub_flow_period())
        .withColumns(sub_flow_period().clip(validity_period()).named(*period_cols))
    )
    return (
        cut_into_slices(tariff_segments)
        .groupBy(date_of("bucket_start").alias("traffic_date"), "cell_id", "tariff")
        .agg(
            count("*").alias("piece_count"),
            F.sum(interval().milliseconds()).alias("active_ms"),
            try_cast_long(decimal_sum("interval_bytes")).alias("total_bytes"),
        )
    )


def _build_tariff_log(tariff_changes: DataFrame, users: DataFrame) -> ChangeLog:
    """Build the tariff change log.

    Each user is seeded with a null tariff so that traffic before their first change is retained.
    """
    initial_rows = (
        users.select("user_id")
        .distinct()
        .withColumn("change_time", timestamp_ntz_lit(datetime.min))
    )
    changes = tariff_changes.unionByName(initial_rows, allowMissingColumns=True)
    return ChangeLog(changes, key="user_id", time="change_time", value="tariff")
