"""Test that sketch-based reports stay within their error bounds, including in estimation mode."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when

from flowslice.functions.clock import SECOND, timestamp_ntz_lit, shift_time
from flowslice.plans.sql import WITH_ALL_ROWS
from flowslice.reports import estimates, queries
from flowslice.sources.tables import read_positions, read_table
from tests.support import at, collect_rows, run_sql


@pytest.fixture(params=["odd", "many users"])
def positions(request, spark, odd_data):
    if request.param == "odd":
        return read_positions(spark, odd_data)
    row_id = col("id")
    hashed_user = pmod(F.hash(row_id), 150_000)
    user = (
        when(row_id % 450 == 0, -1).when(row_id % 1100 == 1, -2).otherwise(hashed_user)
    )
    return spark.range(200_000).select(
        shift_time(timestamp_ntz_lit(at("00:00")), row_id, SECOND).alias(
            "arrival_time"
        ),
        user.cast("string").alias("user_id"),
        when(row_id % 5 == 0, "c").otherwise("a").alias("cell_id"),
    )


def collect_observations(positions):
    rows = collect_rows(positions, "arrival_time", "user_id", "cell_id")
    return [(time.date(), user, cell) for time, user, cell in rows]


def test_distinct_users(positions, tmp_path):
    users = defaultdict(list)
    for day, user, cell in collect_observations(positions):
        if user is not None and cell is not None:
            for group in ((cell, day), (cell, None), (None, day), (None, None)):
                users[group].append(user)
    sketches = estimates.store_user_sketches(positions, str(tmp_path))
    actual = collect_rows(estimates.estimate_distinct_users(sketches))
    assert len(actual) == len(users)
    for cell, day, count, estimate in actual:
        assert count == len(users[cell, day])
        assert estimate == pytest.approx(len(set(users[cell, day])), rel=0.05)


def test_returning_users(spark, positions, odd_data):
    cells = read_table(spark, odd_data, "cells")
    area_by_cell = dict(collect_rows(cells, "cell_id", "area_id"))
    users = defaultdict(set)
    for day, user, cell in collect_observations(positions):
        if user is not None and area_by_cell.get(cell) is not None:
            users[area_by_cell[cell], day].add(user)
    actual = collect_rows(estimates.estimate_returning_users(positions, cells))
    assert len(actual) == len(users)
    for area, day, user_count, returning_count in actual:
        current_users = users[area, day]
        previous_users = users[area, day - timedelta(days=1)]
        tolerance = 0.05 * len(current_users | previous_users)
        assert user_count == pytest.approx(len(current_users), abs=tolerance)
        assert returning_count == pytest.approx(
            len(current_users & previous_users), abs=tolerance if previous_users else 0
        )
        assert 0 <= returning_count <= user_count


def test_hot_keys(positions):
    rows = collect_observations(positions)
    daily_counts = Counter(day for day, _, _ in rows)
    counts = Counter(
        (day, key_type, key)
        for day, user, cell in rows
        for key_type, key in (("user", user), ("cell", cell))
        if key is not None
    )
    actual = {
        row[:3]: row[3:] for row in collect_rows(estimates.estimate_hot_keys(positions))
    }
    assert {
        key for key, count in counts.items() if count >= 0.002 * daily_counts[key[0]]
    } <= set(actual)
    for key, (total, estimate) in actual.items():
        assert total == daily_counts[key[0]]
        assert abs(estimate - counts[key]) <= 0.001 * total <= counts[key]


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_throughput_quantiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = f"""{WITH_ALL_ROWS}
        SELECT cell_id, list_sort(list(flow_bytes / (flow_ms / 1000)))
        FROM sub_flows WHERE flow_bytes > 0 AND cell_id IS NOT NULL GROUP BY ALL"""
    rates = dict(run_sql(data_dir, query).fetchall())
    actual = collect_rows(queries.approx_throughput_quantiles(spark, data_dir))
    assert len(actual) == len(rates)
    for cell, count, *quantiles in actual:
        assert count == len(rates[cell])
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = max(math.floor((probability - 0.01) * count), 1)
            max_rank = min(math.ceil((probability + 0.01) * count + 1), count)
            assert rates[cell][min_rank - 1] <= estimate <= rates[cell][max_rank - 1]
