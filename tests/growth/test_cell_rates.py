"""Test that rate model iterations do not shuffle journeys when the rates can be broadcast."""

import re

import pytest

from flowslice.models.cell_rates import fit_cell_rates
from flowslice.sources.tables import read_feeds
from tests.support import collect_rows


def test_broadcast_avoids_journey_shuffle_with_same_rates(
    spark, odd_data, plan_of, monkeypatch
):
    broadcast_fit = fit_cell_rates(*read_feeds(spark, odd_data), iterations=2)
    assert not re.search(r"\) Exchange\nInput .*located_bytes", plan_of(broadcast_fit))
    monkeypatch.setattr("flowslice.operators.lookup.BROADCAST_BYTES", 0)
    shuffle_fit = fit_cell_rates(*read_feeds(spark, odd_data), iterations=2)
    rates = [
        dict(collect_rows(fit, "cell_id", "bytes_per_second"))
        for fit in (broadcast_fit, shuffle_fit)
    ]
    assert rates[0] == pytest.approx(rates[1])
