"""Predict a user's next cell and impute missing cells from movement history.

Both models use the most frequent cell per context, backing off from per-user to global counts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from flowslice.functions.clock import timestamp_ntz_lit
from flowslice.functions.columns import sum_or_zero
from flowslice.operators.lookup import lookup
from flowslice.operators.ordered import (
    preceding_max,
    following_min,
    scan,
    with_time_blocks,
)
from flowslice.plans.movement import get_handovers
from flowslice.session import materialize

# Backoff order, from the most informative context to the least.
CONTEXT_COLUMN_SETS = (
    ("user_id", "cell_before", "cell_after"),
    ("cell_before", "cell_after"),
    ("user_id", "cell_before"),
    ("user_id",),
)


def predict_next_cell(positions: DataFrame, test_start: datetime) -> DataFrame:
    """Train on handovers before ``test_start`` and evaluate next-cell predictions on the rest."""
    is_test = (col("handover_time") >= timestamp_ntz_lit(test_start)).alias("is_test")
    origin_key = ["user_id", "from_cell_id"]
    transitions = materialize(
        get_handovers(positions).groupBy(*origin_key, "to_cell_id", is_test).count()
    )
    training = transitions.filter(~col("is_test"))
    user_modes = _mode_per_context(training, origin_key, "to_cell_id", "own_habit")
    global_modes = _mode_per_context(
        training, ["from_cell_id"], "to_cell_id", "common_habit"
    )
    hits = when(col("to_cell_id") == col("predicted_cell_id"), col("count"))
    return (
        transitions.filter("is_test")
        .transform(lookup, user_modes, origin_key, "left")
        .transform(lookup, global_modes, ["from_cell_id"], "left")
        .withColumn("predicted_cell_id", coalesce("own_habit", "common_habit"))
        .groupBy(*origin_key, "predicted_cell_id")
        .agg(F.sum("count").alias("test_count"), sum_or_zero(hits).alias("hit_count"))
        .select(*origin_key, "test_count", "predicted_cell_id", "hit_count")
    )


def impute_cells(positions: DataFrame, is_held_out: Column | None = None) -> DataFrame:
    """Impute a cell for each user and timestamp that has a position with a null cell.

    The prediction is the most frequent cell between the same two known cells. Cells in rows
    matching ``is_held_out`` are masked first, so that their predictions can be evaluated.
    """
    cell = col("cell_id") if is_held_out is None else when(~is_held_out, col("cell_id"))
    deduplicated = (
        positions.filter(col("user_id").isNotNull())
        .groupBy("arrival_time", "user_id")
        .agg(F.max(cell).alias("cell_id"), bool_or(cell.isNull()).alias("is_gap"))
    )
    observation = when(col("cell_id").isNotNull(), struct("arrival_time", "cell_id"))
    with_neighbors = materialize(
        scan(
            with_time_blocks(
                deduplicated, "user_id", "arrival_time", sized_by=positions
            ),
            "user_id",
            ["arrival_time"],
            before=preceding_max(observation),
            after=following_min(observation),
        ).select(
            *deduplicated.columns,
            col("before.cell_id").alias("cell_before"),
            col("after.cell_id").alias("cell_after"),
        )
    )
    contexts = posexplode(array(*map(_context_key, CONTEXT_COLUMN_SETS))).alias(
        "level", "context"
    )
    labeled = with_neighbors.filter(col("cell_id").isNotNull()).withColumn(
        "count", lit(1)
    )
    training = labeled.select("cell_id", "count", contexts)
    context_modes = _mode_per_context(
        training, ["level", "context"], "cell_id", "habit"
    )
    global_mode = _mode_per_context(labeled, [], "cell_id", "busiest").scalar()
    matched_level = when(col("habit").isNotNull(), col("level"))
    return (
        with_neighbors.filter("is_gap")
        .select("user_id", "arrival_time", contexts)
        .transform(lookup, context_modes, ["level", "context"], "left")
        .groupBy("user_id", "arrival_time")
        .agg(min_by("habit", matched_level).alias("habit"))
        .withColumn("predicted_cell_id", coalesce("habit", global_mode))
        .drop("habit")
    )


def _context_key(columns: tuple[str, ...]) -> Column:
    """Hash the columns together with their null flags, because a plain hash ignores nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def _mode_per_context(
    counts: DataFrame, context_cols: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the value with the highest total ``count`` per context, choosing the smallest on ties."""
    return (
        counts.groupBy(*context_cols, value_col)
        .agg(F.sum("count").alias("count"))
        .groupBy(*context_cols)
        .agg(min_by(value_col, struct(-col("count"), value_col)).alias(output_col))
    )
