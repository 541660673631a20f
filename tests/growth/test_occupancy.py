"""Occupancy is computed without keeping state for each (user, bucket) pair."""

import re

from flowslice.feeds import POSITIONS
from flowslice.reports.presence import occupancy
from tests.support import assert_same_rows, at, create_df


def test_returning_user_is_counted_once_without_count_distinct(spark, plan_of):
    moves = [
        ("10:00", "a"),
        ("10:10", "b"),
        ("10:20", "a"),
        ("10:30", "b"),
        ("10:40", "a"),
    ]
    rows = [(at(time_str), "u", cell) for time_str, cell in [*moves, ("10:50", None)]]
    result = occupancy(create_df(spark, rows, POSITIONS.schema))
    assert not re.search(r"count\(distinct", plan_of(result))
    assert_same_rows(
        result.filter("cell_id = 'a'"),
        [("a", at("10:00"), 1, 1_200_000, 1), ("a", at("10:30"), 1, 600_000, 0)],
    )
