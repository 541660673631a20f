"""Half-open time intervals represented by two timestamp columns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import greatest, isnull, least, sequence

from flowslice.functions import clock
from flowslice.functions.columns import ColumnOrName, as_column


class Period:
    """The half-open time interval ``[start, end)``.

    A null end means that the period is open-ended.
    """

    def __init__(self, start: ColumnOrName, end: ColumnOrName):
        self.start = as_column(start)
        self.end = as_column(end)

    def ends_after(self, timestamp: Column) -> Column:
        return isnull(self.end) | (timestamp < self.end)

    def is_nonempty(self) -> Column:
        """Return false for zero-length and reversed periods."""
        return self.ends_after(self.start)

    def contains(self, timestamp: ColumnOrName) -> Column:
        return (self.start <= as_column(timestamp)) & self.ends_after(
            as_column(timestamp)
        )

    def overlaps(self, other: Period) -> Column:
        """Return whether the intersection is nonempty; adjacent periods do not overlap."""
        return self.clip(other).is_nonempty()

    def clip(self, other: Period) -> Period:
        """Return the intersection with ``other``, empty or reversed if they do not overlap."""
        return Period(greatest(self.start, other.start), least(self.end, other.end))

    def milliseconds(self) -> Column:
        return clock.duration_ms(self.start, self.end)

    def seconds(self) -> Column:
        return clock.duration_seconds(self.start, self.end)

    def bucket_numbers(
        self, width: timedelta, max_buckets: int | None = None
    ) -> Column:
        """Return the ordered indexes of the buckets that a bounded, nonempty period overlaps."""
        first = clock.bucket_number(self.start, width)
        last = clock.last_bucket_number(self.end, width)
        return sequence(
            first,
            last if max_buckets is None else least(last, first + (max_buckets - 1)),
        )

    def named(self, start: str, end: str) -> dict[str, Column]:
        """Map the given column names to the period's bounds, for use with ``withColumns``."""
        return {start: self.start, end: self.end}
