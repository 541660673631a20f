"""As-of and interval joins against a change log.

A change log records when each key took a value, which is valid until the key's next change.
Changes are sorted per key and day. Oversized days are first deduplicated by timestamp, so even
a hot key's window partition has at most one row per possible timestamp in a day. The last
change of a day gets its end time from a calendar table with one row per key and day. The
calendar also holds the facts' query masks, which prune irrelevant changes before the join.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from flowslice.functions.clock import DAY, bucket_number, bucket_start
from flowslice.functions.periods import Period
from flowslice.operators.bins import (
    QUERY_MASK,
    BIN,
    DAY_NUMBER,
    DailyBins,
    build_query_masks,
    explode_by_day,
    day_bitmask,
)
from flowslice.operators.overlap import join_on_bins
from flowslice.session import materialize


def validity_period() -> Period:
    """Return the validity period of a value in `ChangeLog` results."""
    return Period("valid_from", "valid_to")


@dataclass(frozen=True)
class ChangeLog:
    """A table of changes and the names of its key, time and value columns.

    Timestamp ties resolve to the greatest value, with nulls ordered lowest. Null keys never
    match. Joins add the value column, ``valid_from`` and ``valid_to``; the latter is null for
    a key's last value.
    """

    rows: DataFrame
    key: str
    time: str
    value: str

    def __post_init__(self) -> None:
        dtype = dict(self.rows.dtypes)[self.time]
        if dtype != "timestamp_ntz":
            raise TypeError(f"{self.time} must be a timestamp_ntz column, not {dtype}")

    def latest(self) -> DataFrame:
        """Return the latest record for each key, using the log's original column names."""
        latest_record = F.max(struct(self.time, self.value)).alias("_newest")
        return (
            self._keyed(self.rows)
            .groupBy(self.key)
            .agg(latest_record)
            .select(self.key, "_newest.*")
        )

    def periods(self) -> DataFrame:
        """Return the nonempty validity periods for each key."""
        return self._periods_by_day().drop(DAY_NUMBER)

    def as_of(
        self,
        facts: DataFrame,
        time: str,
        how: str = "inner",
        tolerance: timedelta | None = None,
    ) -> DataFrame:
        """Join each fact to the latest change at or before its ``time``.

        ``how`` is ``inner`` or ``left``. Changes more than ``tolerance`` earlier do not match.
        """
        return self.as_of_each(facts, {"": time}, how, tolerance)

    def as_of_each(
        self,
        facts: DataFrame,
        time_cols: dict[str, str],
        how: str = "inner",
        tolerance: timedelta | None = None,
    ) -> DataFrame:
        """Run several as-of joins that share one pass over the log.

        ``time_cols`` maps each output column prefix to the time column to look up.
        """
        days = {time: bucket_number(time, DAY) for time in time_cols.values()}
        query_times = facts.select(self.key, explode(array(*days)).alias("_time"))
        daily_queries = self._keyed(query_times).withColumn(
            DAY_NUMBER, bucket_number("_time", DAY)
        )
        query_masks = build_query_masks(
            daily_queries, self.key, Period("_time", "_time")
        )
        added_cols = [self.value, "valid_from", "valid_to"]
        periods = self._bins.cover(
            self._periods_by_day(query_masks), validity_period()
        ).select(
            col(self.key).alias("_key"), col(BIN).alias("_period_bin"), *added_cols
        )
        same_bin = expr(f"`{self.key}` = _key AND {BIN} = _period_bin")
        for prefix, time in time_cols.items():
            join_condition = same_bin & validity_period().contains(time)
            if tolerance is not None:
                join_condition &= col(time) - col("valid_from") <= lit(tolerance)
            facts = (
                self._bins.assign(facts.withColumn(DAY_NUMBER, days[time]), time)
                .join(periods.hint("merge"), join_condition, how)
                .select(
                    *facts.columns,
                    *(col(name).alias(prefix + name) for name in added_cols),
                )
            )
        return facts

    def during(self, facts: DataFrame, period: Period) -> DataFrame:
        """Join each fact to every value whose validity overlaps the fact's bounded ``period``."""
        daily_facts = explode_by_day(self._keyed(facts), period)
        query_masks = build_query_masks(daily_facts, self.key, period)
        return self._join(daily_facts, self._periods_by_day(query_masks), period)

    def changes_during(
        self, facts: DataFrame, period: Period, depth: int | None = None
    ) -> DataFrame:
        """Join like `during`, keeping the detail that callers need to rank each fact's log rows.

        A change superseded at the same timestamp either has its own row, with an empty period,
        or is included in the retained row's ``change_count``.

        Set ``depth`` when only a fact's first row and its latest ``depth`` rows are needed.
        Those are always returned, while most intermediate rows are pruned.
        """
        daily_facts = explode_by_day(self._keyed(facts), period)
        query_masks = build_query_masks(daily_facts, self.key, period)
        joined = self._join(
            daily_facts, self._changes_by_day(query_masks, depth), period
        )
        if depth is None:
            return joined
        exceeds_depth = (col("_buried_at") < period.end) & (
            col("valid_from") > period.start
        )
        return joined.filter(~coalesce(exceeds_depth, lit(False))).drop("_buried_at")

    @cached_property
    def _dated(self) -> DataFrame:
        day = bucket_number(self.time, DAY).alias(DAY_NUMBER)
        valid_from = col(self.time).alias("valid_from")
        valid_rows = self._keyed(self.rows).filter(isnotnull(self.time))
        return valid_rows.select(valid_from, self.key, day, self.value)

    @cached_property
    def _days(self) -> DataFrame:
        """Change count and first change time per key and day, used by the bins and the calendar."""
        aggregates = count("*").alias("count"), F.min("valid_from").alias("_opens")
        return materialize(self._dated.groupBy(self.key, DAY_NUMBER).agg(*aggregates))

    @cached_property
    def _bins(self) -> DailyBins:
        return DailyBins.from_counts(self._days, self.key)

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull(self.key))

    def _join(self, facts: DataFrame, changes: DataFrame, period: Period) -> DataFrame:
        validity = validity_period()
        overlaps = (validity.start < period.end) & validity.ends_after(period.start)
        return join_on_bins(facts, changes, period, validity, self._bins).filter(
            overlaps
        )

    def _periods_by_day(self, query_masks: DataFrame | None = None) -> DataFrame:
        return (
            self._changes_by_day(query_masks)
            .filter(validity_period().is_nonempty())
            .drop("change_count")
        )

    def _changes_by_day(
        self, query_masks: DataFrame | None, depth: int | None = None
    ) -> DataFrame:
        """Emit each change for its start day or, given masks, for each day whose mask it overlaps.

        The masks come from `build_query_masks`. They avoid exploding open-ended periods and long
        gaps between changes across days that are never queried.
        """
        regular, oversized = self._bins.split(self._dated)
        deduplicated = oversized.groupBy("valid_from", self.key, DAY_NUMBER).agg(
            F.max(self.value), count("*")
        )
        day_window = Window.partitionBy(self.key, DAY_NUMBER).orderBy(
            "valid_from", self.value
        )
        lead_cols = {"valid_to": lead("valid_from").over(day_window)}
        if depth is not None:
            lead_cols["_buried_at"] = lead("valid_from", depth).over(day_window)
        changes = (
            regular.selectExpr("*", "1L AS change_count")
            .union(deduplicated)
            .withColumns(lead_cols)
        )
        same_day = expr(f"`{self.key}` = _key AND {DAY_NUMBER} = _from_day")
        # The window output is already partitioned and sorted as the sort-merge join requires.
        joined = changes.join(
            self._calendar(query_masks).hint("merge"), same_day
        ).withColumns(
            {
                "_reaches_day": expr("valid_to IS NULL OR _into_day = _from_day"),
                "valid_to": coalesce("valid_to", "_next_change"),
                DAY_NUMBER: col("_into_day"),
            }
        )
        is_relevant = col("_reaches_day")
        if query_masks is not None:
            overlap_mask = day_bitmask(validity_period()).bitwiseAND(col(QUERY_MASK))
            is_relevant = when(is_relevant, overlap_mask) != 0
        return joined.filter(is_relevant).select(*changes.columns)

    def _calendar(self, query_masks: DataFrame | None) -> DataFrame:
        """Map each key and log day to its last change's end time and the days to emit changes for."""
        days = self._days.drop("count").withColumn(QUERY_MASK, lit(None).cast("long"))
        if query_masks is not None:
            days = days.unionByName(query_masks, allowMissingColumns=True)
        # A query row has a null ``_opens``, so it sorts before the log row for the same day.
        key_window = Window.partitionBy(self.key).orderBy(DAY_NUMBER, "_opens")
        follows_query_row = lag(DAY_NUMBER).over(key_window) == col(DAY_NUMBER)
        calendar = days.select(
            self.key,
            expr(f"max(if(_opens IS NULL, NULL, {DAY_NUMBER}))").over(key_window),
            DAY_NUMBER,
            expr("lead(_opens) IGNORE NULLS").over(key_window),
            when(follows_query_row, lag(QUERY_MASK).over(key_window)).otherwise(
                col(QUERY_MASK)
            ),
        ).toDF("_key", "_from_day", "_into_day", "_next_change", QUERY_MASK)
        if query_masks is not None:
            calendar = calendar.filter(isnotnull(QUERY_MASK))
        return calendar.filter(
            Period(bucket_start("_into_day", DAY), "_next_change").is_nonempty()
        )
