"""Recent history of a change log: the latest N rows per key, within a maximum age.

Unlike `ChangeLog.periods`, these operators consider every row. Rows are ordered by time and then
by value, nulls first, and each duplicate counts as a separate entry.
"""

from dataclasses import dataclass
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from flowslice.functions.clock import DAY, SECOND, bucket_number
from flowslice.functions.columns import int_div
from flowslice.operators.change_log import ChangeLog
from flowslice.operators.copies import collapse_duplicates, expand_duplicates
from flowslice.operators.grid import fan_out
from flowslice.operators.ordered import (
    BLOCK,
    preceding_sum,
    lead_struct,
    is_split_key,
    scan,
    with_time_blocks,
)
from flowslice.operators.placement import MIN_ROWS_PER_TASK
from flowslice.session import materialize

# Large enough for a day's timestamps to repeat often, and small enough to sort in memory.
HISTORIES_PER_TASK = 1_200_000


@dataclass(frozen=True)
class HistoryColumns:
    """Value and time column names of a wide-format history, such as ``cell_00`` and ``artm_00``."""

    value_prefix: str
    time_prefix: str
    depth: int

    @property
    def values(self) -> list[str]:
        return [f"{self.value_prefix}_{rank:02d}" for rank in range(self.depth)]

    @property
    def times(self) -> list[str]:
        return [f"{self.time_prefix}_{rank:02d}" for rank in range(self.depth)]


def get_change_blocks(log: ChangeLog) -> DataFrame:
    """Split the log into blocks for `scan`, collapsing duplicates of hot keys into ``copies``."""
    blocks_df = _assign_blocks(log)
    cold_df = blocks_df.filter(~is_split_key()).selectExpr("*", "1L AS copies")
    return cold_df.union(collapse_duplicates(blocks_df.filter(is_split_key())))


def number_changes(log: ChangeLog) -> DataFrame:
    """Number each key's rows from 1 in ``change_no`` and add the next row's time as ``next_time``."""
    scanned_df = scan(
        get_change_blocks(log),
        log.key,
        [log.time, log.value],
        before=preceding_sum("copies"),
        after=lead_struct(log.time),
    )
    is_last_copy = col("copy_index") == col("copies") - 1
    next_time = when(is_last_copy, col("after")[log.time]).otherwise(col(log.time))
    cold_df = scanned_df.filter(~is_split_key()).selectExpr("*", "0L AS copy_index")
    return cold_df.union(
        expand_duplicates(scanned_df.filter(is_split_key()), [log.key, log.time])
    ).select(
        log.key,
        log.time,
        log.value,
        (col("before") + col("copy_index") + 1).alias("change_no"),
        next_time.alias("next_time"),
    )


def get_latest_changes(log: ChangeLog, depth: int, within: timedelta) -> DataFrame:
    """Return each key's latest rows with their ``history_rank``. Age is relative to rank 0.

    Spark applies the rank limit in every input partition before it shuffles, so a hot key sends
    at most ``depth`` rows per partition.
    """
    latest_first = Window.partitionBy(log.key).orderBy(desc(log.time), desc(log.value))
    return (
        log.rows.filter(col(log.key).isNotNull())
        .withColumn("_place", row_number().over(latest_first))
        .filter(col("_place") <= depth)
        .withColumn("_age", first(log.time).over(latest_first) - col(log.time))
        .filter(col("_age") <= lit(within))
        .select(*log.rows.columns, (col("_place") - 1).alias("history_rank"))
    )


def history_as_of(
    log: ChangeLog, facts: DataFrame, time: str, depth: int, within: timedelta
) -> DataFrame:
    """Join each fact to the rows that `get_latest_changes` would return as of its ``time``.

    Adds the log's time and value, ``history_rank`` and ``next_time``. An as-of join finds the
    latest change number; its predecessors then span at most two pages of ``depth`` rows.
    """
    numbered_df = materialize(number_changes(log))
    latest_df = (
        ChangeLog(numbered_df, log.key, log.time, "change_no")
        .as_of(facts, time)
        .withColumnRenamed("change_no", "_newest_no")
    )
    last_page = int_div("_newest_no", depth)
    rank = col("_newest_no") - col("change_no")
    return (
        latest_df.withColumn("_page", explode(array(last_page - 1, last_page)))
        .join(
            numbered_df.withColumn("_page", int_div("change_no", depth)),
            [log.key, "_page"],
        )
        .filter(rank.between(0, depth - 1))
        .filter(col("valid_from") - col(log.time) <= lit(within))
        .withColumn("history_rank", rank.cast("int"))
        .select(*facts.columns, "history_rank", log.value, log.time, "next_time")
    )


def lag_history(
    log: ChangeLog, columns: HistoryColumns, within: timedelta
) -> DataFrame:
    """Return every row with its lag columns, latest first. Lags older than ``within`` are null.

    The result is ``depth`` times as wide as the log, so writing it costs far more than shuffling
    the log. When clustered by key, timestamps rarely repeat and compress poorly. Rows of cold keys
    are therefore clustered by period before the lag columns are added. A period is a day, or
    ``within`` if that is longer.
    """
    blocks_df = _assign_blocks(log)
    period = bucket_number(log.time, max(DAY, within // SECOND * SECOND))
    cold_df = blocks_df.filter(~is_split_key()).withColumn("_period", period)
    runs = _repartition_runs(
        log, _collect_runs(log, cold_df, columns.depth), sized_by=cold_df
    )
    hot_history_df = _lag_across_blocks(
        log, collapse_duplicates(blocks_df.filter(is_split_key())), columns, within
    )
    return _lag_within_runs(log, runs, columns, within).unionByName(hot_history_df)


def unpivot_history(
    wide_df: DataFrame, columns: HistoryColumns, value: str, time: str
) -> DataFrame:
    """Unpivot history columns into rows with a ``history_rank``, dropping empty entries.

    An entry is empty when its time is null; a null value with a time is a valid entry.
    """
    values = array(*columns.values).alias(value)
    times = array(*columns.times).alias(time)
    entries = arrays_zip(values, times)
    id_cols = [
        name
        for name in wide_df.columns
        if name not in {*columns.values, *columns.times}
    ]
    return (
        wide_df.select(*id_cols, posexplode(entries).alias("history_rank", "_place"))
        .select(*id_cols, "history_rank", "_place.*")
        .filter(col(time).isNotNull())
    )


def _assign_blocks(log: ChangeLog) -> DataFrame:
    df = log.rows.filter(col(log.key).isNotNull()).select(log.key, log.time, log.value)
    return with_time_blocks(df, log.key, log.time, sized_by=df)


def _collect_runs(log: ChangeLog, cold_df: DataFrame, depth: int) -> DataFrame:
    """Collect a sorted run of ``_times`` and ``_values`` for each cold key and ``_period``.

    Each run is prefixed with up to ``depth - 1`` rows from the end of the key's previous run, and
    its own rows start at index ``_first``. Earlier runs are outside the lookback window.
    """
    period_rows = sort_array(collect_list(struct(log.time, log.value))).alias("_own")
    tail = F.slice("_own", greatest(size("_own") - depth + 2, lit(1)), depth - 1)
    previous_tail = lag(tail).over(Window.partitionBy(log.key).orderBy("_period"))
    return (
        cold_df.repartition(log.key)
        .groupBy(log.key, "_period")
        .agg(period_rows)
        .withColumn("_carried", previous_tail)
        .withColumn("_rows", coalesce(concat("_carried", "_own"), "_own"))
        .select(
            log.key,
            "_period",
            (size("_rows") - size("_own")).alias("_first"),
            col("_rows")[log.time].alias("_times"),
            col("_rows")[log.value].alias("_values"),
        )
    )


def _repartition_runs(
    log: ChangeLog, runs: DataFrame, sized_by: DataFrame
) -> DataFrame:
    """Range-partition runs by period, splitting large periods by median value.

    This keeps the cardinality of times and values low in each task. Within a period, the longest
    runs sort first: they share the most timestamps, and a Parquet writer only keeps dictionary
    encoding if it pays off on the first rows.
    """
    period_counts = sized_by.groupBy("_period").count()
    total_rows, max_period_rows = (
        count or 0
        for count in period_counts.agg(F.sum("count"), F.max("count")).first()
    )
    rows_per_core = ceil(total_rows / runs.sparkSession.sparkContext.defaultParallelism)
    if max_period_rows <= min(
        max(2 * rows_per_core, MIN_ROWS_PER_TASK), HISTORIES_PER_TASK
    ):
        # Periods are never split here, so there is at most one task per period.
        rows_per_task = MIN_ROWS_PER_TASK
        range_cols = ["_period"]
    else:
        rows_per_task = min(max(rows_per_core, MIN_ROWS_PER_TASK), HISTORIES_PER_TASK)
        range_cols = ["_period", "_median", log.key]
    return (
        runs.withColumn("_median", expr("sort_array(_values)[size(_values) div 2]"))
        .repartitionByRange(max(ceil(total_rows / rows_per_task), 1), *range_cols)
        .sortWithinPartitions(
            "_period", desc(size("_times") - col("_first")), "_median"
        )
    )


def _lag_within_runs(
    log: ChangeLog, runs: DataFrame, columns: HistoryColumns, within: timedelta
) -> DataFrame:
    exploded_df = runs.withColumn(
        "_place", expr("explode(sequence(_first, size(_times) - 1))")
    )
    lagged_df = exploded_df.selectExpr(
        _quote_identifiers(log.key),
        *(
            f"get({source}, _place - {rank}) AS {_quote_identifiers(name)}"
            for source, names in (
                ("_values", columns.values),
                ("_times", columns.times),
            )
            for rank, name in enumerate(names)
        ),
    )
    return _mask_expired_lags(lagged_df, [log.key], columns, within)


def _lag_across_blocks(
    log: ChangeLog, counted: DataFrame, columns: HistoryColumns, within: timedelta
) -> DataFrame:
    """Compute lag columns for hot keys from their deduplicated rows and ``copies`` counts.

    Most rows have all their predecessors in the same block. Only the rows at block boundaries
    are reshuffled by key, to fill in the lags of each block's leading rows.
    """
    depth = columns.depth
    expanded_df = fan_out(counted, least("copies", lit(depth)), "_copy")
    order_cols = [log.time, log.value, "_copy"]
    block_window = Window.partitionBy(log.key, BLOCK).orderBy(*order_cols)
    is_block_head = (row_number().over(block_window) < depth).alias("_opens_block")
    is_block_tail = (
        lead(log.time, depth - 1).over(block_window).isNull().alias("_closes_block")
    )

    def compute_lags(flagged_df: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Project each lag once, since Spark evaluates every occurrence of a window function."""
        window = f"OVER (PARTITION BY {_quote_identifiers(*partition_cols)} ORDER BY {_quote_identifiers(*order_cols)})"
        lagged_df = flagged_df.selectExpr(
            _quote_identifiers(log.key),
            "_opens_block",
            *(
                f"lag({_quote_identifiers(source)}, {rank}) {window} AS {_quote_identifiers(name)}"
                for source, names in (
                    (log.value, columns.values),
                    (log.time, columns.times),
                )
                for rank, name in enumerate(names)
            ),
        )
        return _mask_expired_lags(lagged_df, [log.key, "_opens_block"], columns, within)

    interior_df = compute_lags(
        expanded_df.select("*", is_block_head), [log.key, BLOCK]
    ).filter("NOT _opens_block")
    boundary_flags_df = expanded_df.select("*", is_block_head, is_block_tail)
    head_df = compute_lags(
        boundary_flags_df.filter("_opens_block OR _closes_block"), [log.key]
    ).filter("_opens_block")
    # After the first ``depth`` copies of a row, every lag equals the row itself.
    excess_counts = counted.withColumn("copies", col("copies") - depth)
    excess_df = expand_duplicates(excess_counts, [log.key, log.time])
    excess_history_df = excess_df.selectExpr(
        _quote_identifiers(log.key),
        *(
            f"{_quote_identifiers(log.value)} AS {_quote_identifiers(name)}"
            for name in columns.values
        ),
        *(
            f"{_quote_identifiers(log.time)} AS {_quote_identifiers(name)}"
            for name in columns.times
        ),
    )
    return (
        interior_df.unionByName(head_df)
        .drop("_opens_block")
        .unionByName(excess_history_df)
    )


def _mask_expired_lags(
    lagged_df: DataFrame, kept: list[str], columns: HistoryColumns, within: timedelta
) -> DataFrame:
    cutoff_sql = (
        f"{_quote_identifiers(columns.times[0])} - INTERVAL {within // SECOND} SECONDS"
    )
    return lagged_df.withColumn("_oldest", expr(cutoff_sql)).selectExpr(
        *map(_quote_identifiers, kept),
        *(
            f"if({_quote_identifiers(time)} >= _oldest, {_quote_identifiers(name)}, NULL) AS {_quote_identifiers(name)}"
            for names in (columns.values, columns.times)
            for time, name in zip(columns.times, names)
        ),
    )


def _quote_identifiers(*names: str) -> str:
    return ", ".join(f"`{name}`" for name in names)
