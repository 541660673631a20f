"""Graph algorithms on an edge table with the columns ``src``, ``dst`` and a positive ``weight``.

Each iteration is a few joins and aggregations, so the edges of a high-degree node are partially
aggregated before the shuffle. Lineage is truncated by materializing tables in the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from flowslice.operators.lookup import counting_lookup, fits_broadcast, lookup
from flowslice.session import materialize_as_table

STEPS_PER_CHECK = 5


def degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted in-degree and out-degree of each ``node``."""
    endpoints = posexplode(array("src", "dst")).alias("incoming", "node")
    return (
        edges.select(endpoints, "weight")
        .groupBy("node")
        .agg(
            F.sum(col("weight") * col("incoming")).alias("in_weight"),
            F.sum(col("weight") * (1 - col("incoming"))).alias("out_weight"),
        )
    )


def undirected(edges: DataFrame) -> DataFrame:
    """Return one edge per node pair, with ``src <= dst`` and weights summed over both directions."""
    smaller = least("src", "dst").alias("src")
    larger = greatest("src", "dst").alias("dst")
    return edges.groupBy(smaller, larger).agg(F.sum("weight").alias("weight"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return `degrees` with each node's PageRank ``score``, accurate to a relative ``tolerance``.

    The iteration solves ``y = (1 - d) + d P'y``. Dangling nodes teleport uniformly, so they only
    scale the solution and the final normalization accounts for them. Once no entry changes by
    more than ``e (1 - d)`` in an iteration, every entry has a relative error of at most ``e``.

    If the per-node values are small enough to broadcast, the edges are not reshuffled. They are
    partitioned by destination, so an iteration shuffles about one partial sum per node.
    """
    nodes = materialize_as_table(degrees(edges))
    transition_weight = damping * col("weight") / col("out_weight")
    # A zero-weight self-loop keeps every node in the result and carries its previous value forward.
    transitions = materialize_as_table(
        edges.join(nodes, col("src") == col("node"))
        .select("node", "dst", transition_weight.alias("share"))
        .union(nodes.select("node", "node", lit(0.0)))
        .hint("rebalance", "dst")
    )
    agg_exprs = [
        (1 - damping + F.sum(col("share") * col("value"))).alias("value"),
        F.max(when(col("node") == col("dst"), col("value"))).alias("before"),
    ]
    max_delta_expr = F.max(F.abs(col("value") - col("before")))
    ranks = nodes.select("node", lit(1.0).alias("value"))
    can_broadcast = fits_broadcast(ranks)
    while True:
        for _ in range(STEPS_PER_CHECK):
            if can_broadcast:
                contributions = transitions.join(broadcast(ranks), "node")
            else:
                contributions = lookup(transitions, ranks, ["node"])
            ranks = (
                contributions.groupBy("dst")
                .agg(*agg_exprs)
                .withColumnRenamed("dst", "node")
            )
        ranks = materialize_as_table(ranks)
        total, max_delta = ranks.agg(F.sum("value"), max_delta_expr).first()
        if total is None or max_delta <= (1 - damping) * tolerance / (2 + tolerance):
            scores = ranks.select("node", (col("value") / total).alias("score"))
            return nodes.join(scores, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which need few iterations even for long chains.
    """
    pairs = undirected(edges).filter(col("src") != col("dst"))
    links = materialize_as_table(pairs.select("dst", "src").toDF("node", "root"))
    while not _is_star_forest(links):
        links = materialize_as_table(_small_star(_large_star(links)))
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one link."""
    return (
        links.select(posexplode(array("root", "node")).alias("has_root", "end"))
        .groupBy("end")
        .agg(F.max("has_root").alias("has_root"), count("*").alias("links"))
        .filter("has_root = 1 AND links > 1")
        .isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour.

    The join is salted because the root of a giant component has most of the links.
    """
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    new_root = coalesce("smallest", "root").alias("root")
    return counting_lookup(links, min_neighbours, "root", col("node"), "left").select(
        "node", new_root
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    node_to_link = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    new_links = lookup(links, min_neighbours, ["node"]).select(node_to_link, "smallest")
    return new_links.toDF("node", "root").distinct()
