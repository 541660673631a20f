"""Test that each cell's daily seasonality is aggregated without shuffling partial sums."""

import re

from flowslice.models.forecast import forecast_traffic
from tests.support import at, create_df


def test_seasonality_partial_sums_are_not_shuffled(spark, plan_of):
    rows = [("a", at("10:00", day), 100) for day in range(5)]
    totals = create_df(
        spark, rows, "cell_id string, bucket_start timestamp_ntz, total_bytes bigint"
    )
    forecast = forecast_traffic(
        totals, at("00:00").date(), at("00:00", 4).date(), days=1
    )
    assert not re.search(r"\) Exchange\nInput .*sum#", plan_of(forecast))
    assert forecast.count() == 48
