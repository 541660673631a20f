import random
from datetime import datetime, timedelta

import pytest

from flowslice.feeds import FLOWS, POSITIONS
from tests.support import create_df


@pytest.fixture
def stored_by(monkeypatch):
    """Capture the DataFrames passed at argument index ``place`` to a callable like `materialize`."""

    def spy_on(target, name: str, place: int = 0) -> list:
        captured_dfs, original = [], getattr(target, name)

        def wrapper(*args):
            captured_dfs.append(args[place])
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)
        return captured_dfs

    return spy_on


@pytest.fixture
def crowded_feeds(spark, configure, monkeypatch):
    """Create flows and positions near the epoch with ties, duplicates, nulls and a multi-block hot key."""
    monkeypatch.setattr("flowslice.operators.ordered.ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(
        "flowslice.operators.ordered.NOMINAL_SPAN", timedelta(minutes=10)
    )
    monkeypatch.setattr("flowslice.operators.timeline.ROWS_PER_SIGHTING", 1)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(3)
    users = ["hot"] * 8 + ["a", "b", "é", None]

    def random_time() -> datetime:
        return datetime(1970, 1, 1) + timedelta(minutes=rng.randrange(-90, 90))

    flows = [
        (random_time(), random_time(), rng.choice(["f", None]), rng.choice(users), n)
        for n in range(300)
    ]
    positions = [
        (random_time(), rng.choice(users), rng.choice([*"xyé", None]))
        for _ in range(500)
    ]
    return (
        create_df(spark, flows + flows[:20], FLOWS.schema),
        create_df(spark, positions + positions[:8] * 9, POSITIONS.schema),
    )
