"""Range join on overlapping periods that avoids a Cartesian product per key.

Both sides are exploded into one row per time bin they cover and joined on key and bin. A pair
that shares several bins is deduplicated by keeping only the bin where its later period starts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flowslice.functions.periods import Period
from flowslice.operators.bins import BIN, DailyBins, explode_by_day

# The join buffers a bin's right rows and streams its left rows, so left rows are much cheaper.
LEFT_ROW_WEIGHT = 0.001


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_period: Period,
    right_period: Period,
    within: Period,
    left_starts: DataFrame,
) -> DataFrame:
    """Join rows whose periods overlap for a positive duration inside the closed period ``within``.

    Periods may be open-ended and may overlap others on the same side. ``key`` must be the only
    column name common to both sides. Bin sizes account for both sides. To compute ``left`` only
    once, its density is estimated from ``left_starts``: any cheap table of keys and timestamps
    with a similar density.
    """
    left_period = left_period.clip(within)
    right_period = right_period.clip(within)
    starts = right.select(
        key, right_period.start.alias("start"), lit(1.0).alias("weight")
    )
    starts = starts.union(left_starts.select("*", lit(LEFT_ROW_WEIGHT)))
    # Timestamp arithmetic is slow, so compute end times once per row instead of once per pair.
    left = left.withColumn("_left_end", left_period.end)
    right = right.withColumn("_right_end", right_period.end)
    left_period = Period(left_period.start, "_left_end")
    right_period = Period(right_period.start, "_right_end")
    candidate_pairs = join_on_bins(
        explode_by_day(left, left_period),
        explode_by_day(right, right_period),
        left_period,
        right_period,
        DailyBins.fit(starts, key, "start", col("weight")),
    )
    return candidate_pairs.filter(left_period.overlaps(right_period)).drop(
        "_left_end", "_right_end"
    )


def join_on_bins(
    left: DataFrame,
    right: DataFrame,
    left_period: Period,
    right_period: Period,
    bins: DailyBins,
) -> DataFrame:
    """Join rows that share a bin, once per pair. Both sides must already be exploded by day."""
    # Spark's size estimates ignore the per-bin replication, so neither side may be broadcast.
    return (
        bins.cover(left, left_period, "_left_begins")
        .join(
            bins.cover(right, right_period, "_right_begins").hint("merge"),
            [bins.key, BIN],
        )
        .filter("_left_begins OR _right_begins")
        .drop(BIN, "_left_begins", "_right_begins")
    )
