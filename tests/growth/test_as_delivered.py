"""Test that as-delivered attribution does minimal work per flow-position pair."""

import re

from flowslice.feeds import FLOWS, POSITIONS, is_late
from flowslice.operators import ordered
from flowslice.plans.as_delivered import attribute_as_delivered
from flowslice.sources.tables import read_feeds
from flowslice.streaming import sql
from tests.support import assert_matches_sql


def test_avoids_interval_arithmetic_in_join_and_slice_shuffle(
    spark, odd_data, plan_of, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 15)
    flows, positions = read_feeds(spark, odd_data)
    slices = attribute_as_delivered(
        flows.filter(~is_late(FLOWS.event_time)),
        positions.filter(~is_late(POSITIONS.event_time)),
    )
    plan = plan_of(slices)
    assert not re.search("Join condition: .*INTERVAL", plan)
    assert not re.search(r"\) Exchange\nInput .*interval_bytes", plan)
    assert_matches_sql(slices, odd_data, sql.IMMEDIATE_SLICES)
