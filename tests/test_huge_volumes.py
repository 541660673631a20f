"""Test that one user's overflowing byte counts neither fail reports nor affect other users."""

import pytest
from flowslice.models import queries as models
from flowslice.reports import queries as reports
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, at, collect_rows

MAX_BIGINT = 2**63 - 1
DAYS = 7


@pytest.fixture(scope="module")
def huge_data(tmp_path_factory) -> str:
    """Write a week of small flows, with three `MAX_BIGINT` flows in cell A on the last day."""

    def make_flow(user: str, day: int, volume: int) -> tuple:
        return at("10:00", day), at("10:30", day), "f", user, volume, at("10:30", day)

    flows = [make_flow("huge", day, 100 + day) for day in range(DAYS - 1)]
    flows += [
        make_flow("plain", 0, 900),
        *[make_flow("huge", DAYS - 1, MAX_BIGINT)] * 3,
    ]
    cell_by_user = {"huge": "A", "plain": "B"}
    tables = {
        "flows": flows,
        "positions": [
            (at("08:00"), *user_cell, at("08:00")) for user_cell in cell_by_user.items()
        ],
        "cells": [("A", 1, 1, 0.0, 0.0, 1000), ("B", 2, 2, 0.0, 0.0, 1000)],
        "cell_alarms": [
            (alarm_id, cell, at("09:00"), None, "")
            for alarm_id, cell in enumerate("AB")
        ],
    }
    data_dir = tmp_path_factory.mktemp("huge")
    write_tables(data_dir, tables)
    return str(data_dir)


def test_overflowed_bucket_is_flagged_as_anomaly(spark, huge_data):
    anomalies = reports.cell_traffic_anomalies(spark, huge_data)
    assert_same_rows(anomalies, [("A", at("10:00", DAYS - 1), None, 103, 2)])


def test_overflowed_daily_bytes_are_queued_for_review(spark, huge_data):
    review_queue = models.detect_unusual_users(spark, huge_data)
    reasons = collect_rows(
        review_queue, "user_id", "activity_date", "main_signal", "observed_value"
    )
    assert ("huge", at("10:00", DAYS - 1).date(), "bytes", None) in reasons
