"""Reconcile unattributed bytes and measure the data loss caused by attribution limits."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from flowslice.feeds import FLOW_KEY, FLOWS, POSITIONS, flow_period, is_late
from flowslice.functions.clock import HALF_HOUR, HOUR, date_of
from flowslice.functions.columns import (
    try_cast_long,
    narrow_totals,
    sum_or_zero,
    to_decimal,
    decimal_sum,
)
from flowslice.operators.copies import collapse_duplicates, expand_duplicates
from flowslice.operators.grid import interval
from flowslice.plans.as_delivered import attribute_as_delivered
from flowslice.plans.attribution import (
    LIVE_LIMITS,
    Limits,
    attribute,
    cut_into_slices,
    ranked_stays,
    build_traffic_slices,
)

FLOW_ROW_COLUMNS = [*FLOW_KEY, "flow_start_time", "flow_bytes"]
LIMIT_NAMES = ["max_positions", "max_buckets", "history_hours"]


def find_assumption_violations(
    flows: DataFrame, positions: DataFrame, limits: Limits = LIVE_LIMITS
) -> DataFrame:
    """Find flows that violate the live job's assumptions or have unattributed time under its limits."""
    period = flow_period()
    flags = {
        "no_start_position": isnull("first_arrival")
        | (col("first_arrival") > period.start),
        "stale_position": col("last_arrival").isNotNull()
        & (period.end - col("last_arrival") > lit(limits.history)),
        "too_many_positions": col("positions") > limits.max_positions,
        "too_long": period.end - period.start > lit(limits.max_buckets * HALF_HOUR),
    }
    losses = {
        "lost_ms": period.milliseconds() - col("kept_ms"),
        "lost_bytes": try_cast_long(col("bytes") - col("kept_bytes")),
    }
    violations = (
        _summarize_flow_attribution(flows, positions, limits)
        .withColumns({**flags, **losses})
        .filter(greatest(*flags, col("lost_ms") > 0))
        .select(*FLOWS.columns, *flags, *losses, "copies")
    )
    return expand_duplicates(violations, FLOW_KEY).drop("copies", "copy_index")


def daily_reconciliation(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Break down input bytes per end date into attributed bytes, losses by reason and rounding."""
    # Flows with the same user and period are attributed identically, so reconcile them as a group.
    group_keys = ["user_id", "flow_start_time", "flow_end_time"]
    slices = build_traffic_slices(flows, positions).select(
        *group_keys, "interval_start_time", "interval_bytes"
    )
    period_totals = (
        flows.select(*group_keys, "bytes")
        .unionByName(slices, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            decimal_sum("bytes").alias("input"),
            decimal_sum("interval_bytes").alias("attributed"),
            F.min("interval_start_time").alias("located_from"),
        )
    )
    reasons = {
        "no_duration_bytes": ~flow_period().is_nonempty(),
        "unlocated_bytes": flow_period().is_nonempty() & col("located_from").isNull(),
        "partly_located_bytes": col("located_from") > col("flow_start_time"),
        "rounding_bytes": col("located_from") == col("flow_start_time"),
    }
    remainder = col("input") - col("attributed")
    return (
        period_totals.groupBy(date_of("flow_end_time").alias("end_date"))
        .agg(
            F.sum("input").alias("input_bytes"),
            F.sum("attributed").alias("attributed_bytes"),
            *(
                sum_or_zero(when(condition, remainder)).alias(name)
                for name, condition in reasons.items()
            ),
        )
        .transform(narrow_totals)
    )


def compute_limit_losses(
    flows: DataFrame,
    positions: DataFrame,
    max_positions: Sequence[int] = (10, 20, 40, 80),
    max_buckets: Sequence[int] = (4, 8, 16, 48),
    history_hours: Sequence[int] = (6, 24, 72),
) -> DataFrame:
    """Compute dropped slices, truncated flows and lost bytes for each combination of the limits.

    Attribution runs once. Each slice is labelled with the largest value of each limit that
    would still drop it, and the combinations are evaluated against the totals per label.
    """
    drop_thresholds = [
        _greatest_where(max_positions, lambda limit: col("history_rank") >= limit),
        _greatest_where(max_buckets, lambda limit: col("bucket_index") >= limit),
        _greatest_where(
            history_hours, lambda limit: col("history_age") > lit(limit * HOUR)
        ),
    ]
    slice_labels = [f"slice_{name}" for name in LIMIT_NAMES]
    flow_labels = [f"flow_{name}" for name in LIMIT_NAMES]
    flow_window = Window.partitionBy(*FLOW_ROW_COLUMNS)
    is_last_slice = col("interval_end_time") == col("flow_end_time")
    label_totals = (
        cut_into_slices(ranked_stays(_collapse_duplicate_flows(flows), positions))
        .withColumns(dict(zip(slice_labels, drop_thresholds)))
        .withColumns(
            dict(
                zip(
                    flow_labels,
                    (F.max(label).over(flow_window) for label in slice_labels),
                )
            )
        )
        .groupBy(*slice_labels, *flow_labels)
        .agg(
            F.sum("copies").alias("slices"),
            F.sum(when(is_last_slice, col("copies"))).alias("flows"),
            F.sum(to_decimal("interval_bytes") * col("copies")).alias("bytes"),
        )
    )

    def sum_losses(labels: list[str], metric_col: str) -> Column:
        is_lost = greatest(
            *(col(name) <= col(label) for name, label in zip(LIMIT_NAMES, labels))
        )
        return sum_or_zero(when(is_lost, col(metric_col)))

    # Add an all-null row so that every combination appears even if there are no slices.
    limit_grid = label_totals.unionByName(
        flows.sparkSession.range(1).select(), allowMissingColumns=True
    )
    for name, values in zip(LIMIT_NAMES, (max_positions, max_buckets, history_hours)):
        limit_grid = limit_grid.withColumn(name, explode(lit(list(values))))
    return limit_grid.groupBy(*LIMIT_NAMES).agg(
        sum_losses(slice_labels, "slices").alias("lost_slices"),
        sum_losses(flow_labels, "flows").alias("cut_flows"),
        try_cast_long(sum_losses(slice_labels, "bytes")).alias("lost_bytes"),
    )


def cost_of_not_waiting(
    flows: DataFrame, positions: DataFrame, limits: Limits = LIVE_LIMITS
) -> DataFrame:
    """Compare attribution on delivery with attribution that waits for delayed positions, per end date.

    A flow counts as changed if its duration in any cell differs. ``misplaced_bytes`` sums the
    excess bytes attributed to those cells on delivery, relative to the result after waiting.
    """
    flows = flows.filter(~is_late(FLOWS.event_time))
    positions = positions.filter(~is_late(POSITIONS.event_time))
    deferred = attribute(flows, positions, limits=limits).withColumn("sign", lit(-1))
    immediate = attribute_as_delivered(flows, positions, limits).withColumn(
        "sign", lit(1)
    )
    sign = col("sign")
    duration_differs = col("excess_ms") != 0
    misplaced_bytes = when(
        duration_differs & (col("excess_bytes") > 0), col("excess_bytes")
    )
    return (
        deferred.unionByName(immediate.drop("received_time"))
        .groupBy(*FLOW_KEY, "cell_id")
        .agg(
            F.sum(when(sign < 0, to_decimal("interval_bytes"))).alias("bytes"),
            F.sum(sign * interval().milliseconds()).alias("excess_ms"),
            F.sum(sign * to_decimal("interval_bytes")).alias("excess_bytes"),
        )
        .groupBy(date_of("flow_end_time").alias("end_date"))
        .agg(
            sum_or_zero("bytes").alias("attributed_bytes"),
            count_distinct(when(duration_differs, struct(*FLOW_KEY))).alias(
                "changed_flows"
            ),
            sum_or_zero(misplaced_bytes).alias("misplaced_bytes"),
        )
        .transform(narrow_totals)
    )


def _collapse_duplicate_flows(flows: DataFrame) -> DataFrame:
    return collapse_duplicates(flows.select(*FLOWS.columns))


def _greatest_where(
    values: Sequence[int], predicate: Callable[[int], Column]
) -> Column:
    return coalesce(
        *(when(predicate(value), value) for value in sorted(values, reverse=True))
    )


def _summarize_flow_attribution(
    flows: DataFrame, positions: DataFrame, limits: Limits
) -> DataFrame:
    """Summarize the matched positions and the attributed time and bytes per distinct flow row."""
    # Fetching one stay beyond the limit is enough to detect that it was exceeded.
    stays = ranked_stays(
        _collapse_duplicate_flows(flows), positions, depth=limits.max_positions + 1
    )
    position_count = when(
        col("valid_from") > col("flow_start_time"), col("change_count")
    ).otherwise(1)
    slices = cut_into_slices(
        stays.filter(limits.admit_stay()), max_buckets=limits.max_buckets
    )
    flow_metrics = (
        flows.filter(flow_period().is_nonempty())
        .withColumnRenamed("bytes", "flow_bytes")
        .select(*FLOW_ROW_COLUMNS, lit(1).alias("copies"))
        .unionByName(
            stays.select(*FLOW_ROW_COLUMNS, "valid_from", position_count.alias("met")),
            allowMissingColumns=True,
        )
        .unionByName(
            slices.select(
                *FLOW_ROW_COLUMNS,
                interval().milliseconds().alias("ms"),
                "interval_bytes",
            ),
            allowMissingColumns=True,
        )
    )
    return (
        flow_metrics.groupBy(*FLOW_ROW_COLUMNS)
        .agg(
            F.sum("copies").alias("copies"),
            F.min("valid_from").alias("first_arrival"),
            F.max("valid_from").alias("last_arrival"),
            sum_or_zero("met").alias("positions"),
            sum_or_zero("ms").alias("kept_ms"),
            decimal_sum("interval_bytes").alias("kept_bytes"),
        )
        .withColumnRenamed("flow_bytes", "bytes")
    )
