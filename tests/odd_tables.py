"""Small input tables covering the edge cases that their schemas allow.

All data is synthetic, including the deliberately malformed CSV lines. Timestamps fall on a
coarse grid so that ties and exact boundaries are common, and they span the start of daylight
saving time. One user is a hot key with enough rows to be split into blocks and bins.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from flowslice.sources.tables import SCHEMAS
from tests.support import to_arrow_table

START = datetime(2025, 3, 6)
DAYS = 10
HOT_USER = "hot"
USERS = [
    "ann",
    "ANN",
    "ann ",
    "",
    "o'neil",
    '"quoted',
    "é",
    "é",
    "😀",
    "～",
    "x" * 30,
    None,
]
CELLS = [
    "a",
    "b",
    "c",
    "d",
    "B",
    "",
    "it's",
    "unlisted",
    "a-cell-with-a-long-name",
    None,
]
DELAYS_MINUTES = [0, 0, 5, 5, 10, 60, 120, 120, 121, 600, 3000, -10, -4000]
VOLUMES = [
    None,
    0,
    -5,
    -4001,
    1,
    5,
    7,
    1001,
    999_999,
    400_000_000,
    1_000_000_000,
    2**53 + 1,
]

CELL_ROWS = [
    ("a", 1, 10, 0.0, 0.0, 1_000),
    ("b", 1, 10, 3.0, 4.0, 500_000_000),
    ("c", 2, 20, 60.0, 80.0, 0),
    ("d", 3, None, 25.0, 0.0, None),
    ("B", 3, 20, float("nan"), 1.0, 5),
    ("", 4, 10, float("inf"), 1.0, 1_250),
    ("it's", 5, 30, None, None, -1),
    ("unused", 6, 30, 9.0, 9.0, 100),
]

BAD_POSITION_LINES = [
    "",
    "   ",
    "arrival_time,user_id,cell_id",
    ",ann,a",
    ",,",
    "2025-03-09 02:30:00,ann",
    "2025-03-09 02:30:00,ann,a,",
    '2025-03-09 02:30:00,"a,b",c',
    "2025-03-09 02:30:00;ann;a",
    "2025-03-09T02:30:00,ann,a",
    "2025-03-09 24:00:00,ann,a",
    "2025-03-09 23:59:60,ann,a",
    "2025-02-30 10:00:00,ann,a",
    "2025-3-9 02:30:00,ann,a",
    "2025-03-09 02:30:00.0,ann,a",
    " 2025-03-09 02:30:00,ann,a",
    "٢٠٢٥-03-09 02:30:00,ann,a",
    "2025-03-09 02:30:00,ninechars,a",
    "junk " * 3000,
]
EDGE_CASE_POSITION_LINES = [
    "2025-03-09 02:30:00,😀😀😀😀😀😀😀😀,a",
    "2025-03-09 02:31:00,ann,a\r",
    "2025-03-09 02:32:00,ann,'a\\",
    "2025-03-09 02:33:00,ann, ",
    "2025-03-09 02:34:00,ann,''",
    "1969-12-31 23:59:59,old,a",
    "9999-12-31 23:59:59,ann,b",
]
EDGE_CASE_FLOW_LINES = [
    f"2025-03-09 02:00:00,2025-03-09 03:10:00,f,{user},{volume}"
    for user in ("ann", "old")
    for volume in (
        "+7",
        "-0",
        "007",
        "",
        "1.0",
        "1e3",
        " 1",
        "-",
        "٣",
        "9223372036854775808",
    )
] + [
    "2025-03-09 02:00:00,,f,ann,1",
    "yesterday,,f,ann,1",
    "yesterday,2025-03-09 03:10:00,ninechars,ann,x",
    "2025-03-09 02:00:00,2025-03-09 03:10:00,ninechars,ann,x",
    "0025-03-09 02:00:00,2025-03-09 03:10:00,typo,ann,900000000",
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    positions = _positions(rng)
    flows = _generate_flows(rng)
    return {
        "positions": _add_received_times(rng, positions, event_time=0),
        "flows": _add_received_times(rng, flows, event_time=1),
        "feed_lines": _generate_feed_lines(rng, positions, flows),
        "cells": CELL_ROWS,
        "cell_alarms": _generate_alarms(rng),
        "tariff_changes": [
            (
                _random_timestamp(rng, 30),
                rng.choice(USERS[2:]),
                rng.choice(["basic", "plus", None]),
            )
            for _ in range(300)
        ],
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> None:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )


def _random_timestamp(rng: random.Random, step_minutes: int = 10) -> datetime:
    return START + timedelta(minutes=rng.randrange(0, DAYS * 24 * 60, step_minutes))


def _positions(rng: random.Random) -> list[tuple]:
    rows = [
        (_random_timestamp(rng), rng.choice(USERS), rng.choice(CELLS))
        for _ in range(900)
    ]
    for _ in range(30):
        time, user = _random_timestamp(rng), rng.choice(USERS)
        for _ in range(rng.choice([4, 19, 20, 21, 40])):
            time += timedelta(seconds=rng.choice([0, 7, 60, 120, 121]))
            rows.append((time, user, rng.choice(CELLS[:3])))
    rows += [
        (START + timedelta(days=day), "meter", rng.choice("ab"))
        for day in (0, 1, 4, 5, 9)
    ]
    rows += [(_random_timestamp(rng), user, "a") for user in ("ann", HOT_USER)] * 45
    for _ in range(10_500):
        hour = rng.choice([*range(20, 28), *range(70, 80), *range(186, 196)])
        time = START + timedelta(hours=hour, seconds=rng.randrange(0, 3600, 30))
        rows.append((time, HOT_USER, "d" if 72 <= hour < 78 else rng.choice(CELLS)))
    return rows


def _generate_flows(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(900):
        end = _random_timestamp(rng) + timedelta(seconds=rng.choice([0, 0, 0, 1, 59]))
        duration = timedelta(
            minutes=rng.choice([-10, 0, 1, 10, 20, 30, 30, 90, 240, 250, 1500])
        )
        user = rng.choice([*USERS, HOT_USER, HOT_USER, "meter", "stranger"])
        flow = (
            end - duration,
            end,
            rng.choice(["f", "g'", "", None]),
            user,
            rng.choice(VOLUMES),
        )
        rows += [flow] * rng.choice([1, 1, 1, 1, 2, 3])
        if rng.random() < 0.1:
            rows.append((*flow[:4], rng.choice(VOLUMES)))
            rows.append((flow[0] - timedelta(minutes=20), *flow[1:]))
    return rows


def _add_received_times(
    rng: random.Random, rows: list[tuple], event_time: int
) -> list[tuple]:
    received_rows = [
        (*row, row[event_time] + timedelta(minutes=rng.choice(DELAYS_MINUTES)))
        for row in rows
    ]
    rng.shuffle(received_rows)
    return received_rows


def _generate_alarms(rng: random.Random) -> list[tuple]:
    rows = []
    for alarm_id in range(60):
        raised_at = _random_timestamp(rng)
        minutes = rng.choice([None, -10, 0, 10, 90, 3000])
        cleared_at = None if minutes is None else raised_at + timedelta(minutes=minutes)
        rows += [
            (alarm_id, rng.choice(CELLS), raised_at, cleared_at, "made up")
        ] * rng.choice([1, 2])
    return [*rows, (60, "a", START + timedelta(days=400), None, None)]


def _generate_feed_lines(
    rng: random.Random, positions: list[tuple], flows: list[tuple]
) -> list[tuple]:
    edge_case_delivery_time = datetime(2025, 3, 9, 4)
    files = {
        (edge_case_delivery_time, "cp.csv"): BAD_POSITION_LINES
        + EDGE_CASE_POSITION_LINES,
        (edge_case_delivery_time, "flow.csv"): list(EDGE_CASE_FLOW_LINES),
        (edge_case_delivery_time, "cp.csv.tmp"): ["2025-03-09 02:30:00,ann,stray"],
        (edge_case_delivery_time, "overflow.csv"): EDGE_CASE_FLOW_LINES[:1],
    }
    for file_name, rows, event_time_index in (
        ("cp.csv", positions, 0),
        ("flow.csv", flows, 1),
    ):
        for row in rows:
            if row[event_time_index].day in (8, 9):
                delivery_time = row[event_time_index].replace(minute=0, second=0)
                delivery_time += timedelta(hours=rng.choice([1, 1, 1, 2, 3]))
                line = ",".join("" if field is None else str(field) for field in row)
                files.setdefault((delivery_time, file_name), []).append(line)
    header_lines = ["a header", "a header", "", "2025-03-09 02:30:00,skipped,a"]
    return [
        (f"{delivery_time:%d%H} k+1%", file_name, line_no, line, delivery_time)
        for (delivery_time, file_name), lines in files.items()
        for line_no, line in enumerate([rng.choice(header_lines), *lines], start=1)
    ]
