"""Test attribution on a worked example and on the edge cases of each rule."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, explode, expr, lit, sequence

from flowslice import LIVE_LIMITS, Limits, attribute, attribute_exactly
from flowslice.feeds import FLOWS, POSITIONS
from flowslice.plans.attribution import SLICE_ORDER, sort_slices, find_overflowed_flows
from flowslice.plans.lookups import recent_positions
from flowslice.plans.queries import order_slices
from flowslice.sources.tables import read_feeds
from tests.support import (
    assert_in_emit_order,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
)

# Worked example: three users' positions, four flows, and the expected slices.
EXAMPLE_POSITIONS = [
    ("03:05", "user_2", "cell_4"),
    ("03:30", "user_3", "cell_3"),
    ("04:00", "user_1", "cell_1"),
    ("04:18", "user_1", "cell_2"),
    ("04:25", "user_1", "cell_3"),
    ("05:05", "user_1", "cell_1"),
    ("05:30", "user_1", "cell_2"),
    ("06:30", "user_1", "cell_1"),
    ("06:40", "user_2", "cell_1"),
    ("06:50", "user_1", "cell_3"),
    ("07:00", "user_3", "cell_1"),
]
EXAMPLE_FLOWS = [
    ("04:15", "05:15", "flow_1", "user_1", 60),
    ("04:20", "06:40", "flow_2", "user_1", 140),
    ("06:10", "06:50", "flow_3", "user_2", 20),
    ("06:12", "06:50", "flow_4", "user_3", 20),
]
EXAMPLE_SLICES = [
    ("cell_1", "flow_1-3-0", "04:15", "04:18", 3, 3),
    ("cell_2", "flow_1-2-0", "04:18", "04:25", 7, 10),
    ("cell_3", "flow_1-1-0", "04:25", "04:30", 5, 15),
    ("cell_3", "flow_1-1-1", "04:30", "05:00", 30, 45),
    ("cell_3", "flow_1-1-2", "05:00", "05:05", 5, 50),
    ("cell_1", "flow_1-0-0", "05:05", "05:15", 10, 60),
    ("cell_2", "flow_2-4-0", "04:20", "04:25", 5, 5),
    ("cell_3", "flow_2-3-0", "04:25", "04:30", 5, 10),
    ("cell_3", "flow_2-3-1", "04:30", "05:00", 30, 40),
    ("cell_3", "flow_2-3-2", "05:00", "05:05", 5, 45),
    ("cell_1", "flow_2-2-0", "05:05", "05:30", 25, 70),
    ("cell_2", "flow_2-1-0", "05:30", "06:00", 30, 100),
    ("cell_2", "flow_2-1-1", "06:00", "06:30", 30, 130),
    ("cell_1", "flow_2-0-0", "06:30", "06:40", 10, 140),
    ("cell_4", "flow_3-1-0", "06:10", "06:30", 10, 10),
    ("cell_4", "flow_3-1-1", "06:30", "06:40", 5, 15),
    ("cell_1", "flow_3-0-0", "06:40", "06:50", 5, 20),
    ("cell_3", "flow_4-0-0", "06:12", "06:30", 9, 9),
    ("cell_3", "flow_4-0-1", "06:30", "06:50", 11, 20),
]

TWENTY_MINUTES = (at("10:00"), at("10:20"), 20)
SAME_AS_UNBOUNDED = "the same as without limits"

# Each case: positions, a flow, and the expected (id, cell, bytes) slices without and with limits.
EDGE_CASES = {
    "the latest position never expires": (
        [(at("08:00", -2), "A")],
        TWENTY_MINUTES,
        [("f-0-0", "A", 20)],
        SAME_AS_UNBOUNDED,
    ),
    "a move at the flow's end takes a rank": (
        [(at("08:00"), "A"), (at("10:20"), "B")],
        TWENTY_MINUTES,
        [("f-1-0", "A", 20)],
        SAME_AS_UNBOUNDED,
    ),
    "the greatest cell wins a tie": (
        [
            (at("08:00"), "A"),
            (at("10:10"), "C"),
            (at("10:10"), "B"),
            (at("10:10"), None),
        ],
        TWENTY_MINUTES,
        [("f-3-0", "A", 10), ("f-0-0", "C", 10)],
        SAME_AS_UNBOUNDED,
    ),
    "a stay that ended before the flow gives nothing": (
        [(at("10:00"), "A"), (at("10:05"), "B")],
        (at("10:10"), at("10:20"), 10),
        [("f-0-0", "B", 10)],
        SAME_AS_UNBOUNDED,
    ),
    "stays in one cell are not merged": (
        [(at("08:00"), "A"), (at("10:10"), "A")],
        TWENTY_MINUTES,
        [("f-1-0", "A", 10), ("f-0-0", "A", 10)],
        SAME_AS_UNBOUNDED,
    ),
    "halves are rounded away from zero": (
        [(at("08:00"), "A")],
        (at("10:15"), at("10:45"), -5),
        [("f-0-0", "A", -3), ("f-0-1", "A", -3)],
        SAME_AS_UNBOUNDED,
    ),
    "the bucket limit cuts a long stay's end": (
        [(at("08:00"), "A")],
        (at("10:00"), at("14:30"), 270),
        [(f"f-0-{bucket}", "A", 30) for bucket in range(9)],
        [(f"f-0-{bucket}", "A", 30) for bucket in range(8)],
    ),
    "the position limit cuts a flow's beginning": (
        [(at(f"10:{minute:02d}"), "A") for minute in range(21)],
        (at("10:00"), at("10:21"), 21),
        [(f"f-{rank}-0", "A", 1) for rank in range(20, -1, -1)],
        [(f"f-{rank}-0", "A", 1) for rank in range(19, -1, -1)],
    ),
    "history counts back from the newest position": (
        [(at("10:09:59", -1), "A"), (at("10:10"), "B")],
        TWENTY_MINUTES,
        [("f-1-0", "A", 10), ("f-0-0", "B", 10)],
        [("f-0-0", "B", 10)],
    ),
    "exactly a day of history is kept": (
        [(at("10:10", -1), "A"), (at("10:10"), "B")],
        TWENTY_MINUTES,
        [("f-1-0", "A", 10), ("f-0-0", "B", 10)],
        SAME_AS_UNBOUNDED,
    ),
    "no position": ([], TWENTY_MINUTES, [], SAME_AS_UNBOUNDED),
    "time before the first position is lost": (
        [(at("10:05"), "A")],
        TWENTY_MINUTES,
        [("f-0-0", "A", 15)],
        SAME_AS_UNBOUNDED,
    ),
    "null cells and bytes stay": (
        [(at("08:00"), None)],
        (at("10:00"), at("10:20"), None),
        [("f-0-0", None, None)],
        SAME_AS_UNBOUNDED,
    ),
    "an empty flow": (
        [(at("08:00"), "A")],
        (at("10:10"), at("10:10"), 9),
        [],
        SAME_AS_UNBOUNDED,
    ),
    "a reversed flow": (
        [(at("08:00"), "A")],
        (at("10:10"), at("10:05"), 9),
        [],
        SAME_AS_UNBOUNDED,
    ),
}


@pytest.fixture
def example(spark):
    flows = [(at(start), at(end), *rest) for start, end, *rest in EXAMPLE_FLOWS]
    positions = [(at(time), *rest) for time, *rest in EXAMPLE_POSITIONS]
    return create_df(spark, flows, FLOWS.schema), create_df(
        spark, positions, POSITIONS.schema
    )


def assert_is_example_output(slices):
    rows = sort_slices(slices).collect()
    assert all(row.rowtime == row.flow_end_time for row in rows)
    assert [row[6:] for row in rows] == [
        (cell, slice_id, at(start), at(end), interval_bytes, cumulative_bytes)
        for cell, slice_id, start, end, interval_bytes, cumulative_bytes in EXAMPLE_SLICES
    ]


@pytest.mark.parametrize("limits", [None, LIVE_LIMITS])
def test_worked_example(example, limits):
    assert_is_example_output(attribute(*example, limits=limits))


@pytest.fixture(scope="module")
def edge_slices(spark):
    """Attribute all edge cases together, using each case name as the user ID."""
    positions = [
        (time, name, cell)
        for name, (case_positions, *_) in EDGE_CASES.items()
        for time, cell in case_positions
    ]
    flows = [
        (*flow[:2], "f", name, flow[2]) for name, (_, flow, *_) in EDGE_CASES.items()
    ]
    feeds = create_df(spark, flows, FLOWS.schema), create_df(
        spark, positions, POSITIONS.schema
    )
    return {
        limits: attribute(*feeds, limits=limits)
        .orderBy("interval_start_time")
        .collect()
        for limits in (None, LIVE_LIMITS)
    }


@pytest.mark.parametrize("case", EDGE_CASES)
def test_edge_case(edge_slices, case):
    *_, unbounded, bounded = EDGE_CASES[case]
    for limits, expected in ((None, unbounded), (LIVE_LIMITS, bounded)):
        case_rows = [row for row in edge_slices[limits] if row.user_id == case]
        actual = [
            (row.flow_interval, row.cell_id, row.interval_bytes) for row in case_rows
        ]
        assert actual == (unbounded if expected is SAME_AS_UNBOUNDED else expected)


def test_grid_and_limits_are_configurable(example):
    limits = Limits(max_positions=1, max_buckets=2)
    slices = attribute(*example, grid=timedelta(minutes=15), limits=limits)
    assert_same_rows(
        slices.filter("user_id != 'user_1'").select(
            "flow_interval", "interval_end_time"
        ),
        [
            ("flow_3-0-0", at("06:45")),
            ("flow_3-0-1", at("06:50")),
            ("flow_4-0-0", at("06:15")),
            ("flow_4-0-1", at("06:30")),
        ],
    )


def test_rejects_invalid_arguments(example):
    with pytest.raises(ValueError):
        Limits(max_buckets=0)
    with pytest.raises(ValueError):
        attribute(*example, grid=timedelta(milliseconds=1500))
    flows, positions = example
    with pytest.raises(TypeError, match="timestamp_ntz"):
        attribute(flows, positions.withColumn("arrival_time", current_timestamp()))


def test_running_totals_with_many_duplicates(spark):
    num_copies = 95_000
    copy_index = explode(sequence(lit(1), lit(num_copies)))
    flows = create_df(spark, [(at("10:20"), at("10:40"), "f", "u", 2)], FLOWS.schema)
    positions = create_df(spark, [(at("10:00"), "u", "A")], POSITIONS.schema)
    slices = attribute(
        flows.withColumn("n", copy_index), positions.withColumn("n", copy_index)
    )
    actual = collect_rows(slices, "cumulative_bytes")
    assert sorted(total for (total,) in actual) == list(range(1, 2 * num_copies + 1))


def test_running_total_overflow_is_null_and_reported(spark):
    volumes = {"huge": 2**63 - 1, "plain": 30}
    rows = [
        (at("10:15"), at("10:45"), flow_id, "u", volume)
        for flow_id, volume in volumes.items()
    ]
    positions = create_df(spark, [(at("08:00"), "u", "A")], POSITIONS.schema)
    slices = attribute(create_df(spark, rows, FLOWS.schema), positions)
    assert_same_rows(
        slices.select("interval_bytes", "cumulative_bytes"),
        [(2**62, 2**62), (2**62, None), (15, 15), (15, 30)],
    )
    assert collect_rows(find_overflowed_flows(slices), "flow_id") == [("huge",)]


def test_order_slices_returns_sorted_rows(spark, small_data):
    assert_in_emit_order(collect_rows(order_slices(spark, small_data), *SLICE_ORDER))


def test_exact_attribution_avoids_rounding_drift(spark):
    volumes = [350, -350, 1, 2**63 - 1]
    flows = create_df(
        spark, [(at("09:00"), at("12:00"), "f", "u", v) for v in volumes], FLOWS.schema
    )
    positions = create_df(spark, [(at("08:00"), "u", "A")], POSITIONS.schema)
    totals = (
        attribute_exactly(flows, positions).groupBy("flow_bytes").sum("interval_bytes")
    )
    assert_same_rows(totals, zip(volumes, volumes))
    rounded_slices = attribute(flows.filter("bytes = 350"), positions)
    assert rounded_slices.agg(F.sum("interval_bytes")).first()[0] == 348


def test_recent_positions_match_full_history_for_later_flows(spark, odd_data):
    flows, positions = read_feeds(spark, odd_data)
    cutoff = expr("TIMESTAMP_NTZ '2025-03-09 03:00:00'")
    later_flows = flows.filter(col("flow_end_time") >= cutoff)
    position_history = positions.filter(col("arrival_time") <= cutoff)
    assert_same_rows(
        attribute(later_flows, recent_positions(position_history), limits=LIVE_LIMITS),
        attribute(later_flows, position_history, limits=LIVE_LIMITS),
    )
