"""Test column expressions against plain Python arithmetic."""

from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flowslice.functions import clock
from flowslice.functions.columns import lineage_id
from flowslice.functions.periods import Period
from flowslice.functions.shares import prorate, round_half_away
from tests.support import at, create_df, collect_rows

TIMES = [
    datetime(1, 1, 9),
    datetime(1969, 12, 31, 23, 59, 59, 999_000),
    datetime(1970, 1, 1),
    datetime(2025, 3, 9, 1, 59, 59),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30, 0, 1_000),
    datetime(9999, 12, 31, 23, 59, 59),
]


def test_durations_ignore_dst_and_do_not_overflow(spark):
    pairs = create_df(
        spark, product(TIMES, TIMES), "start timestamp_ntz, end timestamp_ntz"
    )
    for start, end, actual in collect_rows(
        pairs.select("*", clock.duration_ms("start", "end"))
    ):
        assert actual == (end - start) // timedelta(milliseconds=1)


@pytest.mark.parametrize(
    "width", [clock.SECOND, timedelta(minutes=7), clock.HALF_HOUR, clock.DAY]
)
def test_grid_is_epoch_aligned(spark, width):
    times = create_df(spark, zip(TIMES), "time timestamp_ntz")
    actual = times.select(
        "time",
        clock.floor_to_grid("time", width),
        clock.last_bucket_number("time", width),
    )
    for time, bucket_start, last_bucket in collect_rows(actual):
        assert bucket_start == time - (time - clock.EPOCH) % width
        assert last_bucket == (time - clock.TICK - clock.EPOCH) // width


def test_period_overlap_matches_set_intersection(spark):
    def get_covered_minutes(start, end):
        return set(range(start.minute, 9 if end is None else end.minute))

    starts = [at(f"10:0{minute}") for minute in range(4)]
    ends = [*starts, None]
    schema = ", ".join(f"{name} timestamp_ntz" for name in "abcd")
    pairs = create_df(spark, product(starts, ends, starts, ends), schema)
    overlap = Period("a", "b").overlaps(Period("c", "d"))
    for a, b, c, d, actual in collect_rows(pairs.select("*", overlap)):
        assert actual == bool(get_covered_minutes(a, b) & get_covered_minutes(c, d))


def test_round_half_away_matches_spark_round(spark):
    magnitudes = [
        0.0,
        0.49999999999999994,
        0.5,
        1.5,
        2.5,
        9.47,
        2.0**52 - 0.5,
        2.0**52 + 1,
        2.0**62,
    ]
    df = create_df(
        spark,
        [(sign * magnitude,) for magnitude in magnitudes for sign in (1, -1)],
        "x double",
    )
    for actual, expected in collect_rows(
        df.select(round_half_away(col("x")), F.round("x"))
    ):
        assert actual == expected


def test_zero_denominator_and_null_parent_id_return_null(spark):
    null_exprs = [prorate(lit(5), lit(1), lit(0)), lineage_id(lit(None), "id")]
    assert spark.range(1).select(
        *null_exprs, lineage_id(lit("f"), "id", "id")
    ).first() == (
        None,
        None,
        "f-0-0",
    )
