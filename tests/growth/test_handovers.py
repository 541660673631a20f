"""Test that handovers need one shuffle and match a window function partitioned by user."""

from flowslice.plans.movement import get_handovers
from tests.support import assert_same_rows


def test_handovers_use_one_shuffle_and_match_window_function(crowded_feeds, plan_of):
    _, positions = crowded_feeds
    window = "OVER (PARTITION BY user_id ORDER BY arrival_time, cell_id)"
    prev_cell = f"lag(cell_id) {window} AS origin"
    prev_arrival = f"lag(arrival_time) {window}"
    pairs = positions.selectExpr(
        "user_id", prev_cell, "cell_id", prev_arrival, "arrival_time"
    )
    assert_same_rows(
        get_handovers(positions),
        pairs.filter("user_id IS NOT NULL AND origin != cell_id"),
    )
    assert (
        plan_of(get_handovers(positions.filter("user_id != 'hot'"))).count(
            ") Exchange\n"
        )
        == 1
    )
