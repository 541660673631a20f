"""Join skewed data to a smaller lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from flowslice.session import materialize_as_table

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 50_000


def lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` so that adaptive query execution (AQE) can split hot keys.

    AQE only splits a skewed join if both sides read directly from a shuffle. An aggregation on the
    join keys is already partitioned and gets no further shuffle, which leaves all of a hot key's
    rows in one task. An extra join key, derived from the others, forces that shuffle.
    """
    key_hash = xxhash64(*join_keys)
    hashed_rows = rows.withColumn("_tag", key_hash)
    hashed_lookup = lookup_df.withColumn("_tag", key_hash)
    return hashed_rows.join(hashed_lookup, ["_tag", *join_keys], how).drop("_tag")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count: str,
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on a salted ``key``. Both sides must have each key's row count in the column ``count``.

    A key gets one salt per `ROWS_PER_SALT` rows, regardless of the session's AQE settings, or a
    single salt if its count is null. A row's salt is derived from the hash of ``spread_by``, so it
    is deterministic across task retries. ``how`` must not keep unmatched rows of ``table``.
    """
    num_salts = greatest(ceil(col(count) / ROWS_PER_SALT), lit(1))
    salted_rows = rows.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
    replicated_table = table.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop(count)
    return salted_rows.join(replicated_table, [key, "_salt"], how).drop("_salt")


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count: str,
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join the materialized ``table`` if it is small enough, or use `salted_join`.

    Only ``table`` needs the ``count`` column. Duplicate keys in it must have the same count.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    table_with_counts = table.withColumn("_count", col(count))
    hot_keys = (
        table_with_counts.filter(col("_count") > ROWS_PER_SALT)
        .select(key, "_count")
        .distinct()
    )
    rows_with_counts = rows.join(broadcast_if_small(hot_keys), key, "left")
    return salted_join(
        rows_with_counts, table_with_counts, key, "_count", spread_by, how
    ).drop("_count")


def counting_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column,
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Count the rows per key and apply `salted_join`, for when neither side has a count column.

    If ``rows`` is expensive to compute, pass its materialized source table as ``sized_by``.
    """
    key_counts = (
        (rows if sized_by is None else sized_by)
        .groupBy(key)
        .count()
        .toDF(key, "_count")
    )
    hot_keys = broadcast_if_small(
        materialize_as_table(key_counts.filter(col("_count") > ROWS_PER_SALT))
    )
    join_inputs = (df.join(hot_keys, key, "left") for df in (rows, table))
    return salted_join(*join_inputs, key, "_count", spread_by, how).drop("_count")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a table for broadcast if it passes `fits_broadcast`.

    A larger table gets a rebalance hint and uses a shuffle join, in which AQE can split hot keys.
    """
    return broadcast(table) if fits_broadcast(table) else table.hint("rebalance")


def fits_broadcast(table: DataFrame) -> bool:
    """Estimate whether a materialized table with a flat schema fits within `BROADCAST_BYTES`."""
    byte_lengths = [
        octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(map(zeroifnull, byte_lengths), lit(8 + 8 * len(table.columns)))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
