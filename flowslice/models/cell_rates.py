"""Estimate per-cell data rates instead of assuming a uniform rate within each flow."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from flowslice.feeds import flow_period
from flowslice.operators.lookup import fits_broadcast, lookup
from flowslice.plans.attribution import split_flows_by_cell, sub_flow_period
from flowslice.session import materialize_as_table, materialize_by_key

JOURNEY_KEY = ["user_id", "flow_start_time", "flow_end_time"]
ITERATIONS_PER_CHECKPOINT = 5


def fit_cell_rates(
    flows: DataFrame, positions: DataFrame, iterations: int = 10
) -> DataFrame:
    """Fit cell rates by alternately allocating flow bytes by rate and re-estimating the rates.

    A single-cell flow always allocates all its bytes to that cell, so it is aggregated once.
    Only multi-cell flows take part in the iterations. They are materialized by journey key and
    are not shuffled again as long as the rates are small enough to broadcast.
    """
    legs = materialize_as_table(_compute_journey_legs(flows, positions))
    cell_totals = materialize_as_table(
        legs.groupBy("cell_id").agg(
            F.sum("active_seconds").alias("active_seconds"),
            F.sum(when(col("moves"), 0.0).otherwise(col("located_bytes"))).alias(
                "received"
            ),
        )
    )
    multi_cell_legs = materialize_by_key(
        legs.filter("moves").select(
            *JOURNEY_KEY, "cell_id", "seconds", "located_bytes"
        ),
        JOURNEY_KEY,
    )
    weight = col("seconds") * col("bytes_per_second")
    allocated_bytes = (
        col("located_bytes")
        * weight
        / F.sum(weight).over(Window.partitionBy(*JOURNEY_KEY))
    )
    rates = cell_totals.withColumn("bytes_per_second", lit(1.0))
    can_broadcast = fits_broadcast(rates.select("cell_id", "bytes_per_second"))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            rates = materialize_as_table(rates)
        current_rates = rates.select("cell_id", "bytes_per_second")
        rates = (
            lookup(
                multi_cell_legs,
                broadcast(current_rates) if can_broadcast else current_rates,
                ["cell_id"],
            )
            .select("cell_id", allocated_bytes.alias("received"))
            .unionByName(cell_totals, allowMissingColumns=True)
            .groupBy("cell_id")
            .agg(
                F.sum("active_seconds").alias("active_seconds"),
                (F.sum("received") / F.sum("active_seconds")).alias("bytes_per_second"),
                F.sum("received").alias("fitted_bytes"),
            )
        )
    return rates


def _compute_journey_legs(flows: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the time that each journey spends in each cell.

    Allocation is linear in bytes, so a user's flows with the same period form one journey.
    """
    journeys = (
        flows.filter(col("bytes") > 0)
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.sum(col("bytes").cast("double")).alias("bytes"), count("*").alias("flows")
        )
    )
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    located_fraction = F.sum("seconds").over(journey_window) / flow_period().seconds()
    return (
        split_flows_by_cell(journeys, positions)
        .filter(col("cell_id").isNotNull())
        .repartition(*JOURNEY_KEY)
        .groupBy(*JOURNEY_KEY, "flow_bytes", "flows", "cell_id")
        .agg(F.sum(sub_flow_period().seconds()).alias("seconds"))
        .select(
            *JOURNEY_KEY,
            "cell_id",
            "seconds",
            (col("seconds") * col("flows")).alias("active_seconds"),
            (col("flow_bytes") * located_fraction).alias("located_bytes"),
            (count("*").over(journey_window) > 1).alias("moves"),
        )
    )
