"""Looking up each flow's latest position takes one shuffle and matches the generic as-of join."""

from flowslice.feeds import FLOWS
from flowslice.plans.lookups import position_at_flow_end
from flowslice.plans.movement import to_change_log
from tests.support import assert_same_rows


def test_position_lookup_shuffles_once_and_matches_as_of_join(crowded_feeds, plan_of):
    flows, positions = crowded_feeds
    joined = to_change_log(positions).as_of(flows, "flow_end_time")
    matched = position_at_flow_end(flows, positions).drop("age_ms")
    assert_same_rows(matched, joined.select(*FLOWS.columns, "cell_id", "valid_from"))
    unskewed_feeds = (feed.filter("user_id != 'hot'") for feed in crowded_feeds)
    assert plan_of(position_at_flow_end(*unskewed_feeds)).count(") Exchange\n") == 1
