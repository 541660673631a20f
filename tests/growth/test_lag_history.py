"""Lag history evaluates each lag once and is stored compactly."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from flowslice.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    SECOND,
    TICK,
    timestamp_ntz_lit,
    shift_time,
)
from flowslice.operators import history
from flowslice.operators.change_log import ChangeLog
from flowslice.plans import queries
from tests.support import assert_same_rows, at, create_df


def test_each_lag_is_evaluated_once(spark, odd_data, plan_of, configure):
    configure({"spark.sql.debug.maxToStringFields": 1000})
    windows = re.findall("Arguments: .*", plan_of(queries.lag_history(spark, odd_data)))
    assert max(window.count("lag(") for window in windows) == 40


def make_meter_log(spark, days: int) -> ChangeLog:
    """Build a log of 5,000 meters, each reporting ten times a day across 5,000 polling times."""
    meter = col("id") % 5_000
    day = expr("id div 50000")
    seconds = day * (DAY // SECOND) + pmod(xxhash64("id"), lit(5_000)) * 17
    readings_df = spark.range(days * 50_000).select(
        meter.alias("meter"),
        shift_time(timestamp_ntz_lit(at("00:00")), seconds, SECOND).alias("time"),
        (meter % 100).alias("state"),
    )
    return ChangeLog(readings_df, "meter", "time", "state")


def test_stored_history_entry_takes_under_four_bytes(spark, tmp_path):
    columns = history.HistoryColumns("was", "at", depth=4)
    table_path = tmp_path / "history"
    history.lag_history(make_meter_log(spark, days=12), columns, DAY).write.parquet(
        str(table_path)
    )
    assert spark.read.parquet(str(table_path)).count() == 600_000
    total_bytes = sum(file.stat().st_size for file in table_path.glob("*.parquet"))
    assert total_bytes / (600_000 * columns.depth) < 4


def test_large_day_is_partitioned_by_value(spark, monkeypatch):
    monkeypatch.setattr(history, "HISTORIES_PER_TASK", 10_000)
    wide_df = history.lag_history(
        make_meter_log(spark, 1), history.HistoryColumns("was", "at", 2), DAY
    )
    by_task = wide_df.withColumn("task", spark_partition_id()).groupBy("task")
    _, row_counts, state_counts = zip(
        *by_task.agg(F.count("*"), count_distinct("was_00")).collect()
    )
    assert (
        sum(row_counts) == 50_000
        and max(row_counts) < 15_000
        and max(state_counts) < 35
    )


@pytest.mark.parametrize(
    "depth, within", [(1, DAY), (3, timedelta(0)), (6, DAY), (20, 60 * HOUR)]
)
def test_history_spans_day_and_partition_boundaries(spark, monkeypatch, depth, within):
    monkeypatch.setattr(history, "HISTORIES_PER_TASK", 100)
    rng = random.Random(5)
    times = [
        EPOCH + step * 12 * HOUR + offset * TICK
        for step in range(-8, 8)
        for offset in (-1, 0)
    ]
    logs = [
        sorted(
            (
                (rng.choice(times), rng.choice(["", "x", "é", None]))
                for _ in range(count)
            ),
            key=lambda change: (change[0], change[1] is not None, change[1] or ""),
        )
        for count in range(1, 100, 2)
    ]
    rows, expected = [(None, EPOCH, "x")], []
    for meter, changes in enumerate(logs):
        for i, (event_time, state) in enumerate(changes):
            recent = [
                change
                for change in changes[i::-1][:depth]
                if event_time - change[0] <= within
            ]
            lag_times, lag_states = zip(
                *recent, *[(None, None)] * (depth - len(recent))
            )
            rows.append((meter, event_time, state))
            expected.append((meter, *lag_states, *lag_times))
    rng.shuffle(rows)
    df = create_df(spark, rows, "meter bigint, time timestamp_ntz, state string")
    columns = history.HistoryColumns("was", "at", depth)
    wide_df = history.lag_history(
        ChangeLog(df, "meter", "time", "state"), columns, within
    )
    assert_same_rows(wide_df, expected)
