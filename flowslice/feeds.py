"""Definitions of the two input feeds and the check for late-arriving rows."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from flowslice.functions.periods import Period

MAX_ID_LENGTH = 8
ALLOWED_DELAY = timedelta(hours=2)

# Approximate read limit per folder and micro-batch, so a backlog is processed incrementally.
MAX_BATCH_BYTES = 16 << 30


@dataclass(frozen=True)
class Feed:
    """An input feed's name, CSV file name, fields in file order and event-time column."""

    name: str
    file_name: str
    fields: tuple[tuple[str, str], ...]
    event_time: str

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.fields)

    @property
    def delivered_schema(self) -> str:
        """The feed schema plus the ``received_time`` column."""
        return f"{self.schema}, received_time timestamp_ntz"

    def columns_of_type(self, target_type: str) -> list[str]:
        return [name for name, dtype in self.fields if dtype == target_type]


POSITIONS = Feed(
    name="positions",
    file_name="cp.csv",
    fields=(
        ("arrival_time", "timestamp_ntz"),
        ("user_id", "string"),
        ("cell_id", "string"),
    ),
    event_time="arrival_time",
)

FLOWS = Feed(
    name="flows",
    file_name="flow.csv",
    fields=(
        ("flow_start_time", "timestamp_ntz"),
        ("flow_end_time", "timestamp_ntz"),
        ("flow_id", "string"),
        ("user_id", "string"),
        ("bytes", "bigint"),
    ),
    event_time="flow_end_time",
)

ALL_FEEDS = (POSITIONS, FLOWS)

# Deduplication key: rows that share it are duplicates or corrections of the same flow.
FLOW_KEY = ["user_id", "flow_id", "flow_end_time"]


def flow_period() -> Period:
    return Period("flow_start_time", "flow_end_time")


def is_late(event_time_col: str, allowed_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Return whether a row was received more than ``allowed_delay`` after its event time.

    Lateness is a property of the row alone, so it does not depend on how rows were batched.
    """
    return col("received_time") - col(event_time_col) > lit(allowed_delay)
