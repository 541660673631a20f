"""Test that day bucketing stays cheap, since it runs on every row of a join."""

from datetime import datetime

from flowslice.functions.clock import DAY, EPOCH, TICK, bucket_number
from tests.support import assert_same_rows, create_df


def test_day_bucket_number_uses_unix_date(spark):
    times = [
        datetime.min,
        EPOCH - TICK,
        EPOCH,
        datetime(2025, 3, 9, 2, 30),
        datetime.max,
    ]
    df = create_df(spark, [(time,) for time in times], "time timestamp_ntz")
    day_number = bucket_number("time", DAY)
    assert "unix_date" in str(day_number)
    assert_same_rows(
        df.select(day_number), [((time - EPOCH) // DAY,) for time in times]
    )
