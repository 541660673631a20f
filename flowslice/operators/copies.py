"""Collapse duplicate rows so that each distinct row is processed once.

Feeds resend records, and a stuck producer can repeat one record indefinitely. Duplicates share
every key, so repartitioning cannot separate them. Instead, they are collapsed into a count before
a transform that sorts rows and expanded again afterwards.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, sequence, xxhash64

from flowslice.functions.columns import int_div
from flowslice.operators.grid import fan_out
from flowslice.operators.lookup import broadcast_if_small
from flowslice.session import materialize

Transform = Callable[[DataFrame], DataFrame]

COPIES_PER_CHUNK = 10_000

# Hot keys are detected by sampling. A ten-chunk key yields about 100 rows; the threshold is 10.
SAMPLE_FRACTION = 0.001


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(collapsed_df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 0 in ``copy_index``.

    Copies are generated in chunks, so a row with billions of them is expanded by many tasks.
    The first chunks of rows with equal ``partition_cols`` end up in the same partition.
    """
    num_chunks = int_div(col("copies") + (COPIES_PER_CHUNK - 1), COPIES_PER_CHUNK)
    chunks = fan_out(collapsed_df, num_chunks, "_lot")
    first_index = col("_lot") * COPIES_PER_CHUNK
    last_index = least(first_index + COPIES_PER_CHUNK, col("copies")) - 1
    return (
        chunks.repartition(*partition_cols, "_lot")
        .withColumn("copy_index", explode(sequence(first_index, last_index)))
        .drop("_lot")
    )


def transform_with_duplicates(
    df: DataFrame,
    key: list[str],
    transform: Transform,
    hot_key_transform: Transform | None = None,
) -> DataFrame:
    """Apply ``transform``, collapsing and re-expanding duplicates for hot keys only.

    Like ``expand_duplicates(transform(collapse_duplicates(df)), key)``, but only hot keys incur
    the two shuffles. A ``key`` is hot if it has more than about `COPIES_PER_CHUNK` rows. All other
    rows go through ``transform`` uncollapsed, with ``copies`` set to 1. ``transform`` must process
    keys independently and give the same result on either path, so that hot key detection only
    affects performance.
    """

    def transform_uncollapsed(cold_df: DataFrame) -> DataFrame:
        return transform(cold_df.selectExpr("*", "1L AS copies")).selectExpr(
            "*", "0L AS copy_index"
        )

    sample_counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*key).alias("_flood"))
        .count()
    )
    hot_keys = sample_counts.filter(
        col("count") >= COPIES_PER_CHUNK * SAMPLE_FRACTION
    ).select("_flood")
    if hot_keys.isEmpty():
        return transform_uncollapsed(df)
    hot_key_lookup = broadcast_if_small(materialize(hot_keys))
    is_hot_key = xxhash64(*key) == col("_flood")
    collapsed_df = materialize(
        collapse_duplicates(df.join(hot_key_lookup, is_hot_key, "left_semi"))
    )
    expanded_df = expand_duplicates((hot_key_transform or transform)(collapsed_df), key)
    return transform_uncollapsed(
        df.join(hot_key_lookup, is_hot_key, "left_anti")
    ).union(expanded_df)
