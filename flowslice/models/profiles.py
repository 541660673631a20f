"""Cluster cells into types, such as residential, office and road, by daily activity profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    var_pop,
    zeroifnull,
)

from flowslice.functions.clock import HOUR
from flowslice.operators.grid import interval, split_on_grid
from flowslice.plans.attribution import split_flows_by_cell, sub_flow_period
from flowslice.session import materialize

HOURS_PER_DAY = 24
NUM_CELL_TYPES = 4


def build_activity_profiles(
    flows: DataFrame, positions: DataFrame, min_sub_flows: int = 50
) -> DataFrame:
    """Compute the fraction of sub-flow time per hour of day for cells with enough sub-flows."""
    hourly_activity = (
        split_on_grid(split_flows_by_cell(flows, positions), sub_flow_period(), HOUR)
        .filter(col("cell_id").isNotNull())
        .groupBy("cell_id", F.hour("bucket_start").alias("hour"))
        .agg(
            F.sum(interval().milliseconds()).alias("ms"),
            count_if(col("bucket_index") == 0).alias("begun"),
        )
    )
    profile = transform(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: zeroifnull(try_element_at("ms_by_hour", hour)) / col("ms"),
    )
    return (
        hourly_activity.groupBy("cell_id")
        .agg(
            map_from_entries(collect_list(struct("hour", "ms"))).alias("ms_by_hour"),
            F.sum("ms").alias("ms"),
            F.sum("begun").alias("sub_flows"),
        )
        .filter(col("sub_flows") >= min_sub_flows)
        .select("cell_id", profile.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, seed: int = 1) -> DataFrame:
    """Cluster the profiles with k-means and return each cell's cluster and peak hour.

    K-means can converge to a poor local optimum, so its result is only used if it has a lower
    cost than the baseline of grouping cells by their busiest quarter of the day.
    """
    hours_per_quarter = HOURS_PER_DAY // NUM_CELL_TYPES
    quarter_totals = array(
        *(
            aggregate(
                F.slice("profile", start + 1, hours_per_quarter),
                lit(0.0),
                lambda acc, x: acc + x,
            )
            for start in range(0, HOURS_PER_DAY, hours_per_quarter)
        )
    )
    cells = materialize(
        profiles.withColumns(
            {
                "peak_hour": _argmax(col("profile")),
                "by_quarter": _argmax(quarter_totals),
            }
        )
    )
    cluster_col = "by_quarter"
    baseline_cost = clustering_cost(cells, "by_quarter")
    # A zero-cost baseline cannot be improved, and k-means needs at least two distinct profiles.
    if baseline_cost:
        features = cells.withColumn("features", array_to_vector("profile"))
        model = KMeans(k=NUM_CELL_TYPES, seed=seed, predictionCol="learned").fit(
            features
        )
        cells = model.transform(features)
        if clustering_cost(cells, "learned") < baseline_cost:
            cluster_col = "learned"
    return cells.select("cell_id", "peak_hour", col(cluster_col).alias("cluster_no"))


def clustering_cost(profiles: DataFrame, cluster_col: str) -> float:
    """Return the within-cluster sum of squared distances from each profile to its centroid."""
    return (
        profiles.select(cluster_col, posexplode("profile").alias("hour", "share"))
        .groupBy(cluster_col, "hour")
        .agg((var_pop("share") * count("*")).alias("cost"))
        .agg(zeroifnull(F.sum("cost")))
        .first()[0]
    )


def _argmax(values: Column) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")
