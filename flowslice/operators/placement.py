"""Partitioning strategies that co-locate all rows with the same key."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array_position, expr, get, pmod, xxhash64

from flowslice.functions.clock import DAY, bucket_number
from flowslice.functions.columns import int_div

# AQE does not coalesce an explicit number of partitions, so request fewer for small inputs.
MIN_ROWS_PER_TASK = 50_000

_TASK = "_task"


@dataclass(frozen=True)
class HashPartitioner:
    """Partitions rows by the hash of ``key``."""

    key: list[str]

    def shuffle(self, df: DataFrame) -> DataFrame:
        return df.repartition(*self.key)

    def window(self, *extra_cols: str) -> WindowSpec:
        """Return a window partitioned by the key and ``extra_cols`` that reuses the `shuffle`."""
        return Window.partitionBy(*self.key, *extra_cols)


@dataclass(frozen=True)
class DatePartitioner(HashPartitioner):
    """Assigns each date a contiguous range of partitions, proportional to its row count.

    A date-partitioned write produces at most tasks + dates files, compared with tasks x dates for
    hash partitioning. Unlike range partitioning, it does not compute its input twice to sample it.
    """

    task: Column
    tasks: int

    @classmethod
    def fit(cls, df: DataFrame, key: list[str], time_col: str) -> HashPartitioner:
        """Size the ranges from the row count per date in ``df``. ``time_col`` must be in ``key``."""
        day = bucket_number(time_col, DAY)
        daily_counts = sorted(df.filter(day.isNotNull()).groupBy(day).count().collect())
        if not daily_counts:
            return HashPartitioner(key)
        days, counts = zip(*daily_counts)
        *offsets, total_rows = accumulate(counts, initial=0)
        day_index = array_position(_long_array_literal(days), day).cast("int") - 1
        offset, count = (
            get(_long_array_literal(values), day_index) for values in (offsets, counts)
        )
        position = offset + pmod(xxhash64(*key), count)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            num_partitions, max(num_cores, total_rows // MIN_ROWS_PER_TASK)
        )
        return cls(
            key,
            int_div(position * num_partitions, total_rows).cast("int"),
            num_partitions,
        )

    def shuffle(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_TASK, self.task).repartitionById(self.tasks, _TASK)

    def window(self, *extra_cols: str) -> WindowSpec:
        return super().window(_TASK, *extra_cols)


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
