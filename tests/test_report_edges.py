"""Boundary tests for report thresholds, with hand-computed expected results."""

from flowslice.feeds import POSITIONS
from flowslice.reports import cells, mobility
from flowslice.sources.tables import SCHEMAS
from tests.support import assert_same_rows, at, create_df

TOTALS_SCHEMA = "cell_id string, bucket_start timestamp_ntz, total_bytes bigint"
INVENTORY = [
    ("A", 1, 10, 0.0, 0.0, 1000),
    ("B", 2, 20, 3.0, 4.0, 1000),
    ("C", 3, 30, 0.0, 6.0, 1000),
]


def make_positions(spark, **positions_by_user: list[tuple[str, str]]):
    rows = [
        (at(time), user, cell)
        for user, positions in positions_by_user.items()
        for time, cell in positions
    ]
    return create_df(spark, rows, POSITIONS.schema)


def test_congestion_begins_at_exactly_80_percent(spark):
    loads = {
        "10:00": 799,
        "10:30": 800,
        "11:00": 900,
        "11:30": 799,
        "12:00": 800,
        "13:00": 800,
    }
    totals = create_df(
        spark, [("A", at(time), load) for time, load in loads.items()], TOTALS_SCHEMA
    )
    assert_same_rows(
        cells.congestion_episodes(
            totals, create_df(spark, INVENTORY, SCHEMAS["cells"])
        ),
        [
            ("A", at("10:30"), at("11:30"), 1700, 0.9),
            ("A", at("12:00"), at("12:30"), 800, 0.8),
            ("A", at("13:00"), at("13:30"), 800, 0.8),
        ],
    )


def test_ping_pong_handover_lasts_at_most_120_seconds(spark):
    positions = make_positions(
        spark,
        quick=[("09:00", "A"), ("10:00", "B"), ("10:02:00", "A")],
        slow=[("09:00", "A"), ("10:00", "B"), ("10:02:01", "A")],
    )
    assert_same_rows(
        mobility.find_ping_pong_handovers(positions), [("A", "B", 1, 1, 120_000)]
    )


def test_trip_stop_lasts_at_least_30_minutes(spark):
    positions = make_positions(
        spark,
        stopping=[("08:00", "A"), ("10:00", "B"), ("10:30:00", "C")],
        passing=[("08:00", "A"), ("10:00", "B"), ("10:29:59", "C")],
    )
    assert_same_rows(
        mobility.trip_matrix(positions, create_df(spark, INVENTORY, SCHEMAS["cells"])),
        [(10, 20, 10, 1, 1, 0), (20, 30, 10, 1, 1, 0), (10, 30, 10, 1, 1, 1_799_000)],
    )


def test_implausible_move_exceeds_both_5_km_and_300_kmh(spark):
    positions = make_positions(
        spark,
        five_km=[("10:00", "A"), ("10:00:01", "B")],
        at_the_limit=[("10:00", "A"), ("10:01:12", "C")],
        too_fast=[("10:00", "A"), ("10:01:11", "C")],
    )
    assert_same_rows(
        mobility.find_implausible_moves(
            positions, create_df(spark, INVENTORY, SCHEMAS["cells"])
        ),
        [("too_fast", at("10:00").date(), 1, 1, 6.0)],
    )


def test_ties_break_by_earliest_hour_and_lowest_cell_id(spark):
    rows = [("B", "10:00", 9), ("A", "10:00", 5), ("A", "10:30", 5), ("B", "10:30", 5)]
    rows += [("A", "15:00", 10)]
    totals = create_df(
        spark, [(cell, at(time), load) for cell, time, load in rows], TOTALS_SCHEMA
    )
    assert_same_rows(
        cells.busy_hours(totals).select("cell_id", "busy_start", "busy_bytes"),
        [("A", at("10:00"), 10), ("B", at("10:00"), 14)],
    )
    assert_same_rows(
        cells.top_cells(totals, count=1).select(
            "bucket_start", "cell_id", "previous_rank"
        ),
        [(at("10:00"), "B", None), (at("10:30"), "A", 2), (at("15:00"), "A", None)],
    )
