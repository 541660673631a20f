"""Data quality and out-of-order arrival metrics for the input feeds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    length,
    lit,
    struct,
    when,
)

from flowslice.feeds import FLOWS, MAX_ID_LENGTH, POSITIONS, Feed, flow_period
from flowslice.functions.clock import DAY, bucket_number, date_of
from flowslice.functions.columns import sum_or_zero
from flowslice.operators.copies import collapse_duplicates
from flowslice.operators.lookup import lookup
from flowslice.operators.ordered import BLOCK, preceding_max, scan

WAIT_MINUTES = (0, 5, 15, 60, 120, 360, 1440)


def disorder_profile(
    df: DataFrame, feed: Feed, delays: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """Count the late rows and affected users for each watermark delay, given in minutes.

    A row is late if its event time lags the maximum of earlier deliveries by more than the delay.
    """
    deliveries = (
        df.groupBy("received_time")
        .agg(F.max(feed.event_time).alias("newest"))
        .withColumns(
            {"feed": lit(feed.name), BLOCK: bucket_number("received_time", DAY)}
        )
    )
    high_watermarks = scan(
        deliveries, "feed", ["received_time"], front=preceding_max("newest")
    )
    lag = col("front") - col(feed.event_time)
    late_counts = [
        count_if(lag > lit(timedelta(minutes=delay))).alias(f"behind_{delay}")
        for delay in delays
    ]
    with_watermarks = df.join(high_watermarks, "received_time")
    user_counts = with_watermarks.groupBy("user_id").agg(
        F.count("*").alias("rows"), *late_counts
    )
    delay_metrics = [
        struct(
            lit(delay).alias("wait_minutes"),
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(f"behind_{delay}").alias("behind_rows"),
            F.count(when(col(f"behind_{delay}") > 0, col("user_id"))).alias(
                "behind_users"
            ),
        )
        for delay in delays
    ]
    profile = user_counts.agg(array(*delay_metrics).alias("profile"))
    return profile.select(lit(feed.name).alias("feed"), inline("profile"))


def quality_report(
    flows: DataFrame, positions: DataFrame, cells: DataFrame
) -> DataFrame:
    """Count rows that fail a schema, key or referential integrity check, per feed, date and issue."""
    return _count_position_issues(positions, cells).unionByName(
        _count_flow_issues(flows, positions)
    )


def _count_position_issues(positions: DataFrame, cells: DataFrame) -> DataFrame:
    issues = {
        **_common_issue_counts(POSITIONS),
        "null_cell": _copies_if(col("cell_id").isNull()),
        "unlisted_cell": _copies_if(
            col("cell_id").isNotNull() & col("listed").isNull()
        ),
    }
    has_conflict = col("user_id").isNotNull() & (F.count("cell_id") > 1)
    issues_by_arrival = (
        collapse_duplicates(positions.select(*POSITIONS.columns))
        .join(cells.select("cell_id", lit(True).alias("listed")), "cell_id", "left")
        .groupBy("user_id", "arrival_time")
        .agg(
            *(F.sum(count).alias(name) for name, count in issues.items()),
            when(has_conflict, F.sum("copies")).alias("conflicting_cell"),
        )
    )
    counts = {name: col(name) for name in [*issues, "conflicting_cell"]}
    return _sum_issues_by_date(issues_by_arrival, POSITIONS, counts)


def _count_flow_issues(flows: DataFrame, positions: DataFrame) -> DataFrame:
    known_users = positions.select("user_id").distinct().withColumn("known", lit(True))
    issues = {
        **_common_issue_counts(FLOWS),
        "null_flow_id": _copies_if(col("flow_id").isNull()),
        "null_bytes": _copies_if(col("bytes").isNull()),
        "negative_bytes": _copies_if(col("bytes") < 0),
        "no_duration": _copies_if(~flow_period().is_nonempty()),
        "unknown_user": _copies_if(col("user_id").isNotNull() & col("known").isNull()),
    }
    enriched = lookup(
        collapse_duplicates(flows.select(*FLOWS.columns)),
        known_users,
        ["user_id"],
        "left",
    )
    return _sum_issues_by_date(enriched, FLOWS, issues)


def _common_issue_counts(feed: Feed) -> dict[str, Column]:
    longest_id_length = greatest(*map(length, feed.columns_of_type("string")))
    return {
        "null_user": _copies_if(col("user_id").isNull()),
        "id_too_long": _copies_if(longest_id_length > MAX_ID_LENGTH),
        "repeated": col("copies") - 1,
    }


def _copies_if(condition: Column) -> Column:
    return when(condition, col("copies"))


def _sum_issues_by_date(
    df: DataFrame, feed: Feed, issues: dict[str, Column]
) -> DataFrame:
    return (
        df.groupBy(
            lit(feed.name).alias("feed"), date_of(feed.event_time).alias("event_date")
        )
        .agg(*(F.sum(count).alias(name) for name, count in issues.items()))
        .unpivot(["feed", "event_date"], list(issues), "issue", "row_count")
        .filter(col("row_count") > 0)
    )
