"""Test the skew-safe operators against brute force, using bins small enough to split every key."""

from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, length, lit, struct, zeroifnull

from flowslice import ChangeLog, Period, split_on_grid
from flowslice.functions.clock import EPOCH, timestamp_ntz_lit
from flowslice.operators import bins, history, ordered, sweep
from flowslice.operators.overlap import overlap_join
from tests.support import assert_same_rows, at, create_df, collect_rows

LOG_SCHEMA = "meter string, time timestamp_ntz, state string"
FACT_SCHEMA = "meter string, start timestamp_ntz, end timestamp_ntz"
FOREVER = at("00:00", 999)

KEYS = ["a", "a", "a", "b", None]
STATES = ["x", "y", "", None]
TIMES = [
    at("00:00", day) + timedelta(minutes=minutes)
    for day in (0, 0, 1, 4)
    for minutes in (0, 0.001, 1, 30, 288, 360, 480, 719, 720, 1439)
]
CASES_PER_TABLE = 50


@st.composite
def tables(draw, *column_values: list, most_rows: int):
    """Generate one table of many cases with disjoint keys, so one Spark job checks them all."""
    rng = draw(st.randoms(use_true_random=True))
    return [
        (key and f"{key}{case}", *map(rng.choice, column_values))
        for case in range(CASES_PER_TABLE)
        for key in rng.choices(KEYS, k=rng.randint(0, most_rows))
    ]


logs = tables(TIMES, STATES, most_rows=40)
facts = tables(TIMES, TIMES, most_rows=25)

fast_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(autouse=True)
def tiny_bins(monkeypatch):
    monkeypatch.setattr(bins, "ROWS_PER_DAILY_BIN", 2)
    monkeypatch.setattr(ordered, "ROWS_PER_BLOCK", 3)
    monkeypatch.setattr(ordered, "NOMINAL_SPAN", timedelta(days=1))


def make_change_log(spark, rows):
    return ChangeLog(create_df(spark, rows, LOG_SCHEMA), "meter", "time", "state")


def group_and_sort_rows(rows):
    """Group rows by non-null key and sort each group by time, then value (nulls first)."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: (*row[:2], row[2] is not None, row[2] or ""),
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def reference_periods(rows):
    return [
        (key, value, time, next_row[1])
        for group in group_and_sort_rows(rows)
        for (key, time, value), next_row in pairwise([*group, (None, FOREVER)])
    ]


@fast_settings
@given(log=logs, spans=facts)
def test_interval_join(spark, log, spans):
    periods = reference_periods(log)
    joined = make_change_log(spark, log).during(
        create_df(spark, spans, FACT_SCHEMA), Period("start", "end")
    )
    assert_same_rows(
        joined.select("meter", "start", "end", "state", "valid_from"),
        [
            (key, start, end, value, valid_from)
            for key, start, end in spans
            for period_key, value, valid_from, valid_to in periods
            if period_key == key and max(start, valid_from) < min(end, valid_to)
        ],
    )


@fast_settings
@given(log=logs, spans=facts)
def test_as_of_join_with_tolerance(spark, log, spans):
    periods = reference_periods(log)
    tolerance = timedelta(hours=12)

    def lookup_as_of(key, time):
        matches = [
            (value, valid_from)
            for period_key, value, valid_from, valid_to in periods
            if period_key == key
            and valid_from <= time < valid_to
            and time - valid_from <= tolerance
        ]
        return matches[0] if matches else (None, None)

    df = create_df(spark, spans, FACT_SCHEMA)
    joined = make_change_log(spark, log).as_of(df, "end", "left", tolerance)
    assert_same_rows(
        joined.drop("valid_to"),
        [(*row, *lookup_as_of(row[0], row[2])) for row in spans],
    )


@fast_settings
@given(left=facts, right=tables(TIMES, TIMES + [None] * len(TIMES), most_rows=25))
def test_overlap_join_with_open_ended_periods(spark, left, right):
    lower_bound = at("05:00")
    upper_bound = at("06:00", 4)
    joined = overlap_join(
        create_df(spark, left, FACT_SCHEMA),
        create_df(spark, right, FACT_SCHEMA).toDF("meter", "since", "until"),
        "meter",
        Period("start", "end"),
        Period("since", "until"),
        within=Period(timestamp_ntz_lit(lower_bound), timestamp_ntz_lit(upper_bound)),
        left_starts=create_df(spark, left, FACT_SCHEMA).select("meter", "start"),
    )
    assert_same_rows(
        joined,
        [
            (key, start, end, right_start, right_end)
            for key, start, end in left
            for right_key, right_start, right_end in right
            if key
            and right_key == key
            and max(start, right_start, lower_bound)
            < min(end, right_end or FOREVER, upper_bound)
        ],
    )


@fast_settings
@given(log=logs)
def test_scan_matches_native_window_functions(spark, log):
    df = create_df(spark, {row for row in log if row[0]}, LOG_SCHEMA)
    order_cols = ["time", "state"]
    state_length = length("state")
    actual = ordered.scan(
        ordered.with_time_blocks(df, "meter", "time", sized_by=df),
        "meter",
        order_cols,
        before=ordered.lag_struct("state"),
        after=ordered.lead_struct("time", "state"),
        total=ordered.preceding_sum(state_length),
        most=ordered.preceding_max("state"),
        least=ordered.preceding_min("state"),
        ahead=ordered.following_min("state"),
    )
    window = Window.partitionBy("meter").orderBy(*order_cols)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumns(
        {
            "before": lag(struct("state")).over(window),
            "after": lead(struct("time", "state")).over(window),
            "total": zeroifnull(F.sum(state_length).over(preceding_window)),
            "most": F.max("state").over(preceding_window),
            "least": F.min("state").over(preceding_window),
            "ahead": F.min("state").over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(actual.drop(ordered.BLOCK).collect(), expected.collect())


@fast_settings
@given(log=logs)
def test_lag_history_and_unpivot(spark, log):
    columns = history.HistoryColumns("was", "at", depth=4)
    lookback = timedelta(days=1)
    wide_df = history.lag_history(make_change_log(spark, log), columns, lookback)
    long_df = history.unpivot_history(
        wide_df.withColumn("now", col("at_00")), columns, "state", "time"
    )
    assert_same_rows(
        long_df,
        [
            (key, current_time, rank, value, time)
            for group in group_and_sort_rows(log)
            for i, (key, current_time, _) in enumerate(group)
            for rank, (_, time, value) in enumerate(group[i::-1][: columns.depth])
            if current_time - time <= lookback
        ],
    )


@fast_settings
@given(spans=facts)
def test_merge_periods(spark, spans):
    expected = []
    for key, start, end in sorted(row for row in spans if row[0] and row[1] < row[2]):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            _, merged_start, merged_end, count = expected.pop()
            expected.append((key, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    df = create_df(spark, spans, FACT_SCHEMA)
    merged = sweep.merge_periods(
        df, "meter", Period("start", "end"), rows_merged=lit(1)
    )
    assert_same_rows(merged.drop("previous_end"), expected)


@fast_settings
@given(spans=facts, minutes=st.sampled_from([7, 30, 1440]))
def test_split_on_grid_covers_period_without_gaps_or_overlaps(spark, spans, minutes):
    width = timedelta(minutes=minutes)
    distinct_spans = {("a", *row[1:]) for row in spans}
    slices = split_on_grid(
        create_df(spark, distinct_spans, FACT_SCHEMA), Period("start", "end"), width
    )
    slices_by_span = {
        span: list(group)
        for span, group in groupby(sorted(collect_rows(slices)), lambda row: row[:3])
    }
    assert set(slices_by_span) == {span for span in distinct_spans if span[1] < span[2]}
    for (_, start, end), group in slices_by_span.items():
        assert [row[5] for row in group] + [end] == [start] + [row[6] for row in group]
        for expected_index, (
            *_,
            index,
            bucket_start,
            slice_start,
            slice_end,
        ) in enumerate(group):
            assert index == expected_index and not (bucket_start - EPOCH) % width
            assert bucket_start <= slice_start < slice_end <= bucket_start + width
