"""Bounded lookback over a change log, using a single shuffle instead of a join.

Facts and changes are unioned and shuffled together by key. To handle skew, hot keys are split into
time blocks, each prefixed with the latest preceding changes, and blocks with many facts are salted
into chunks. Rows are ordered by time, then value, nulls first. Null keys and times never match.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    rand,
    row_number,
    shiftleft,
    xxhash64,
)

from flowslice.functions.clock import TICK, shift_time
from flowslice.operators import timeline_arrays
from flowslice.operators.change_log import ChangeLog
from flowslice.operators.copies import collapse_duplicates
from flowslice.operators.grid import fan_out
from flowslice.operators.ordered import (
    BLOCK,
    UNSPLIT_BLOCK,
    is_split_key,
    with_time_blocks,
)
from flowslice.operators.timeline_arrays import KEY, LOT, ORDER, TIME, VALUE
from flowslice.session import materialize

FACTS_PER_LOT = 50_000
MAX_CHUNKS_PER_BLOCK = 1 << 20

# Inverse sampling rate for hot key detection. Block boundaries affect performance, not results.
ROWS_PER_SIGHTING = 100

_IS_FACT = "_is_fact"

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(timeline_arrays)


def join_recent_changes(
    log: ChangeLog, facts: DataFrame, time: str, depth: int, since: str | None = None
) -> DataFrame:
    """Join each fact to the latest ``depth`` log rows for its key at or before its ``time``.

    Adds the log's value column, ``valid_from``, ``valid_to`` (null for the latest match),
    ``history_rank`` (0 for the latest match) and ``history_age`` (time until the latest match).
    Duplicate log rows are ranked separately. ``since`` optionally names another timestamp column
    of ``facts``; log rows superseded by that time are excluded.
    """
    normalized_facts = facts.withColumnsRenamed({log.key: KEY, time: TIME})
    matched = _match_facts_to_changes(
        _assign_chunks(
            _union_with_facts(_normalize_changes(log), normalized_facts), depth
        ),
        normalized_facts.columns,
        since,
        depth,
    )
    return matched.withColumnsRenamed({KEY: log.key, TIME: time, VALUE: log.value})


def find_transitions(log: ChangeLog) -> DataFrame:
    """Return the log rows whose value differs from the previous row for the same key.

    Adds ``previous_value`` and ``previous_time``. Changes to or from null are excluded.
    """
    rows = _grouped(_assign_chunks(_normalize_changes(log), depth=1))
    previous_exprs = f"{TIME} AS previous_time", f"{VALUE} AS previous_value"
    schema = rows.selectExpr(KEY, TIME, VALUE, *previous_exprs).schema
    transitions = rows.mapInArrow(timeline_arrays.transitions, schema)
    return transitions.withColumnsRenamed(
        {KEY: log.key, TIME: log.time, VALUE: log.value}
    )


def _normalize_changes(log: ChangeLog) -> DataFrame:
    changes = log.rows.select(log.key, log.time, log.value, lit(False))
    return changes.toDF(KEY, TIME, VALUE, _IS_FACT)


def _union_with_facts(changes: DataFrame, facts: DataFrame) -> DataFrame:
    return changes.unionByName(
        facts.withColumn(_IS_FACT, lit(True)), allowMissingColumns=True
    )


def _assign_chunks(rows: DataFrame, depth: int) -> DataFrame:
    """Add a chunk id (`LOT`) so each chunk has every change needed for a lookback of ``depth``."""
    valid_rows = rows.filter(isnotnull(KEY) & isnotnull(TIME))
    key_sample = rows.select(KEY).sample(1 / ROWS_PER_SIGHTING, seed=0)
    with_blocks = with_time_blocks(
        valid_rows, KEY, TIME, sized_by=key_sample, weight=ROWS_PER_SIGHTING
    )
    unsplit_rows = with_blocks.filter(~is_split_key()).withColumnRenamed(BLOCK, LOT)
    # Materialize the random values so that retried tasks assign facts to the same chunks.
    hot_rows = materialize(
        with_blocks.filter(is_split_key()).withColumn("_draw", rand(seed=0))
    )
    if hot_rows.isEmpty():
        return unsplit_rows
    facts = hot_rows.filter(_IS_FACT)
    num_chunks = least(
        ceil(count("*") / FACTS_PER_LOT), lit(MAX_CHUNKS_PER_BLOCK)
    ).alias("_lots")
    oversized_blocks = facts.groupBy(KEY, BLOCK).agg(num_chunks).filter("_lots > 1")
    salts = expr(
        f"if({_IS_FACT}, array(floor(_draw * _lots)), sequence(0L, _lots - 1))"
    )
    salted_rows = (
        _union_with_facts(_with_lookback_rows(hot_rows, depth), facts)
        .join(broadcast(oversized_blocks), [KEY, BLOCK], "left")
        .fillna({"_lots": 1})
        .withColumn(LOT, explode(salts))
        .withColumn(LOT, col(BLOCK) * MAX_CHUNKS_PER_BLOCK + col(LOT))
    )
    return unsplit_rows.union(salted_rows.select(*unsplit_rows.columns))


def _with_lookback_rows(hot_rows: DataFrame, depth: int) -> DataFrame:
    """Return each block's changes plus the ``depth`` changes preceding the block.

    Duplicates are capped at ``depth`` copies, since no lookback can reach more than that.
    """
    columns = [KEY, BLOCK, TIME, VALUE, _IS_FACT]
    deduplicated = collapse_duplicates(hot_rows.filter(~col(_IS_FACT)).select(*columns))
    block_changes = fan_out(deduplicated, least("copies", lit(depth)), "_copy").select(
        *columns
    )
    recency_rank = row_number().over(
        Window.partitionBy(BLOCK, KEY).orderBy(desc(TIME), desc(VALUE))
    )
    latest_changes = (
        block_changes.withColumn("_place", recency_rank)
        .filter(col("_place") <= depth)
        .drop("_place")
    )
    lookback_cutoffs = hot_rows.groupBy(KEY, BLOCK).agg(
        shift_time(F.min(TIME), -1, TICK).alias(TIME)
    )
    boundary_rows = _union_with_facts(latest_changes, lookback_cutoffs).withColumn(
        LOT, lit(UNSPLIT_BLOCK)
    )
    lookback_rows = _match_facts_to_changes(boundary_rows, [KEY, BLOCK], None, depth)
    return block_changes.union(
        lookback_rows.select(KEY, BLOCK, "valid_from", VALUE, lit(False))
    )


def _grouped(rows: DataFrame) -> DataFrame:
    """Repartition and sort so that each chunk's rows are contiguous, changes before facts.

    The sort key is packed into a single long to keep the sort cheap.
    """
    sort_key = shiftleft(xxhash64(KEY, LOT), 1) + col(_IS_FACT).cast("long")
    shuffled = rows.repartition(KEY, LOT)
    return (
        shuffled.withColumn(ORDER, sort_key).drop(_IS_FACT).sortWithinPartitions(ORDER)
    )


def _match_facts_to_changes(
    rows: DataFrame, kept: list[str], since: str | None, depth: int
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    schema = ", ".join(f"`{name}` {dtypes[name]}" for name in [*kept, VALUE]) + (
        ", valid_from timestamp_ntz, valid_to timestamp_ntz"
        ", history_rank bigint, history_age interval day to second"
    )
    match_batches = partial(
        timeline_arrays.recent_changes, kept=kept, since=since, depth=depth
    )
    return _grouped(rows).mapInArrow(match_batches, schema)
