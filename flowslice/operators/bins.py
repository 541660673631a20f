"""Adaptive time bins that get narrower where a key has many rows.

Adding a bin to a window partition or join key spreads a hot key across many tasks, while
a low-volume key keeps one wide bin. Bin widths only affect performance, never results.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from flowslice.functions.clock import DAY, SECOND, bucket_number, last_bucket_number
from flowslice.functions.columns import ColumnOrName, int_div
from flowslice.functions.periods import Period
from flowslice.operators.lookup import broadcast_if_small
from flowslice.session import materialize

MIN_BIN_SECONDS = 60
ROWS_PER_DAILY_BIN = 64

DAY_NUMBER = "_day"
BIN = "_bin"
QUERY_MASK = "_asked"

_DAY_SECONDS = DAY // SECOND
_DAY_START = f"({DAY_NUMBER} * {_DAY_SECONDS})"


def is_oversized(rows_per_bin: int) -> Column:
    return col("count") > 2 * rows_per_bin


def compute_bin_widths(
    counts: DataFrame, span: timedelta, rows_per_bin: int
) -> DataFrame:
    """Compute the ``_width`` in seconds that splits each oversized slot into target-sized bins.

    ``counts`` is a materialized table with each slot's key columns and the ``count`` of its rows,
    which are spread over ``span``. All oversized slots are returned, with no limit on their number.
    """
    width = (
        f"greatest(ceil({span // SECOND * rows_per_bin} / count), {MIN_BIN_SECONDS})"
    )
    oversized = counts.filter(is_oversized(rows_per_bin))
    return broadcast_if_small(oversized.withColumn("_width", expr(width)).drop("count"))


def explode_by_day(df: DataFrame, period: Period) -> DataFrame:
    """Explode each row into one row per `DAY_NUMBER` that its bounded period overlaps."""
    days = explode(period.bucket_numbers(DAY))
    return df.filter(period.start < period.end).withColumn(DAY_NUMBER, days)


def day_bitmask(period: Period) -> Column:
    """Return a bitmask of the 64ths of day `DAY_NUMBER` that the period overlaps, end inclusive."""

    def bit_index(second: Column) -> Column:
        return int_div(second, _DAY_SECONDS // 64).cast("int")

    midnight = expr(_DAY_START)
    full_mask = lit(-1).cast("long")
    first_bit = bit_index(
        greatest(bucket_number(period.start, SECOND) - midnight, lit(0))
    )
    last_bit = bit_index(
        least(bucket_number(period.end, SECOND) - midnight, lit(_DAY_SECONDS - 1))
    )
    start_mask = call_function("shiftleft", full_mask, first_bit)
    return start_mask.bitwiseAND(
        call_function("shiftrightunsigned", full_mask, 63 - last_bit)
    )


def build_query_masks(daily_rows: DataFrame, key: str, period: Period) -> DataFrame:
    """Compute `QUERY_MASK` per key and day as the bitwise OR of each row's `day_bitmask`."""
    return daily_rows.groupBy(key, DAY_NUMBER).agg(
        bit_or(day_bitmask(period)).alias(QUERY_MASK)
    )


@dataclass(frozen=True)
class DailyBins:
    """One bin per key and day, or several if the day is oversized.

    A bin is identified by its start in epoch seconds. Rows to bin must have a `DAY_NUMBER` column.
    """

    key: str
    widths: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, time: ColumnOrName, weight: Column | int = 1
    ) -> DailyBins:
        """Size the bins so that each has a total row ``weight`` of about `ROWS_PER_DAILY_BIN`."""
        grouped = df.groupBy(key, bucket_number(time, DAY).alias(DAY_NUMBER))
        counts = grouped.agg(F.sum(lit(weight)).alias("count")).filter(
            is_oversized(ROWS_PER_DAILY_BIN)
        )
        return cls.from_counts(materialize(counts), key)

    @classmethod
    def from_counts(cls, counts: DataFrame, key: str) -> DailyBins:
        slots = counts.select(key, DAY_NUMBER, "count").toDF(
            "_slot_key", "_slot_day", "count"
        )
        return cls(key, compute_bin_widths(slots, DAY, ROWS_PER_DAILY_BIN))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those on regular days and those on oversized days."""
        join_condition = self._is_listed()
        regular = df.join(self.widths, join_condition, "left_anti")
        return regular, df.join(self.widths, join_condition, "left_semi")

    def assign(self, df: DataFrame, time: ColumnOrName) -> DataFrame:
        """Replace the day column with the `BIN` that contains ``time``."""
        seconds = {"_second": bucket_number(time, SECOND)}
        return self._binned(df, seconds, _bin_start_sql("_second")).drop("_second")

    def cover(
        self, df: DataFrame, period: Period, start_flag_col: str = "_begins"
    ) -> DataFrame:
        """Replace each daily row with one row per `BIN` of that day that the period overlaps.

        The column named by ``start_flag_col`` indicates whether the period starts in that bin.
        """
        seconds = {
            "_first": bucket_number(period.start, SECOND),
            "_last": last_bucket_number(period.end, SECOND),
        }
        first_bin = _bin_start_sql(f"greatest(_first, {_DAY_START})")
        last_second = f"least(_last, {_DAY_START} + {_DAY_SECONDS - 1})"
        bin_starts = f"sequence({first_bin}, {last_second}, _width)"
        bin_sql = f"explode(if(_width IS NULL, array({_DAY_START}), {bin_starts}))"
        binned = self._binned(df, seconds, bin_sql)
        return binned.selectExpr(
            "* EXCEPT (_first, _last)", f"_first >= {BIN} AS {start_flag_col}"
        )

    def _is_listed(self) -> Column:
        return expr(f"`{self.key}` = _slot_key AND {DAY_NUMBER} = _slot_day")

    def _binned(
        self, df: DataFrame, seconds: dict[str, Column], bin_sql: str
    ) -> DataFrame:
        return (
            df.join(self.widths, self._is_listed(), "left")
            .withColumns(seconds)
            .withColumn(BIN, expr(bin_sql))
            .drop(DAY_NUMBER, *self.widths.columns)
        )


def _bin_start_sql(second: str) -> str:
    return f"{second} - ({second} - {_DAY_START}) % coalesce(_width, {_DAY_SECONDS})"
