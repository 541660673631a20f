"""Split periods into fixed-width time buckets."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, posexplode, sequence

from flowslice.functions.clock import HALF_HOUR, bucket_start
from flowslice.functions.periods import Period


def interval() -> Period:
    """Return the period defined by the interval columns that `split_on_grid` adds."""
    return Period("interval_start_time", "interval_end_time")


def split_on_grid(
    rows: DataFrame,
    period: Period,
    width: timedelta = HALF_HOUR,
    max_buckets: int | None = None,
) -> DataFrame:
    """Explode each closed period into one row per bucket it overlaps, up to ``max_buckets``.

    Adds ``bucket_index`` (from 0), ``bucket_start``, ``interval_start_time`` and
    ``interval_end_time``. Empty and reversed periods produce no rows. No shuffle is required.
    """
    buckets = posexplode(period.bucket_numbers(width, max_buckets))
    bucket = Period(
        bucket_start("_bucket", width), bucket_start(col("_bucket") + 1, width)
    )
    interval_cols = period.clip(bucket).named(
        "interval_start_time", "interval_end_time"
    )
    return (
        rows.filter(period.start < period.end)
        .select("*", buckets.alias("bucket_index", "_bucket"))
        .withColumns({"bucket_start": bucket.start, **interval_cols})
        .drop("_bucket")
    )


def fan_out(rows: DataFrame, num_copies: Column | int, index: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 0 in the column ``index``."""
    count = lit(num_copies)
    return rows.filter(count > 0).withColumn(
        index, explode(sequence(lit(0), count - 1))
    )
