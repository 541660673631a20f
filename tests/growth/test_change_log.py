"""Test that a change log join prunes changes that cannot match any fact row."""

from flowslice.feeds import FLOWS, POSITIONS, flow_period
from flowslice.operators import change_log
from flowslice.plans.movement import to_change_log
from tests.support import assert_same_rows, at, create_df


def test_unmatched_changes_are_pruned_before_join(spark, stored_by):
    positions = [
        (at(f"{hour:02d}:00", day), "u", f"{hour}")
        for day in (0, 1)
        for hour in range(24)
    ]
    flows = create_df(spark, [(at("10:20"), at("10:25"), "f", "u", 1)], FLOWS.schema)
    join_inputs = stored_by(change_log, "join_on_bins", place=1)
    pairs = to_change_log(create_df(spark, positions, POSITIONS.schema)).during(
        flows, flow_period()
    )
    assert_same_rows(pairs.select("cell_id"), [("10",)])
    assert join_inputs[0].count() == 1
