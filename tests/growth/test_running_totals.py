"""Running totals are exact over the full 64-bit range without decimal arithmetic."""

from itertools import accumulate

from flowslice.plans.attribution import SUB_FLOW_SCHEMA, build_slice_table
from tests.support import at, create_df, collect_rows


def test_running_totals_are_exact_without_decimals(spark, plan_of):
    volumes = [None, 2**62, -1, 2**62, 1, -(2**63), -(2**63), -1, 2**22 + 1]
    starts = [at(f"10:0{minute}") for minute in range(len(volumes))]
    end = at("10:20")
    rows = [
        (
            "u",
            "f",
            start,
            end,
            volume,
            (end - start).seconds * 1000,
            "f-0",
            "a",
            start,
            end,
        )
        for start, volume in zip(starts, volumes)
    ]
    slices = build_slice_table(create_df(spark, rows, SUB_FLOW_SCHEMA))
    totals = [
        total if -(2**63) <= total < 2**63 else None
        for total in accumulate(volumes[1:])
    ]
    actual = collect_rows(slices.orderBy("interval_start_time"), "cumulative_bytes")
    assert actual == list(zip([None, *totals]))
    assert "decimal" not in plan_of(slices)
