"""Analyze network structure using the handover graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest

from flowslice.operators import graph
from flowslice.operators.grouping import build_bounded_groups
from flowslice.operators.lookup import lookup
from flowslice.plans.movement import count_handovers
from flowslice.session import materialize_as_table


def build_handover_graph(positions: DataFrame) -> DataFrame:
    """Build and materialize the weighted edge table used by the functions in this module."""
    return materialize_as_table(count_handovers(positions).toDF("src", "dst", "weight"))


def compute_centrality(edges: DataFrame) -> DataFrame:
    """Compute each cell's PageRank in the handover graph, to prioritize repairs."""
    return graph.page_rank(edges).toDF("cell_id", "entry_count", "exit_count", "score")


def find_tuning_clusters(edges: DataFrame, min_percent: int = 10) -> DataFrame:
    """Find connected components over edges with at least ``min_percent`` of each end's handovers."""
    handover_counts = materialize_as_table(_count_handovers_per_cell(edges))
    strong_edges = (
        graph.undirected(edges)
        .join(handover_counts.toDF("src", "src_load"), "src")
        .join(handover_counts.toDF("dst", "dst_load"), "dst")
        .filter(col("weight") * 100 >= greatest("src_load", "dst_load") * min_percent)
    )
    components = graph.connected_components(strong_edges).withColumnRenamed(
        "node", "cell_id"
    )
    clusters = handover_counts.join(components, "cell_id", "left").select(
        "cell_id", coalesce("root", "cell_id").alias("cluster_id")
    )
    sizes = clusters.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return lookup(clusters, sizes, ["cluster_id"]).select(
        "cell_id", "cluster_id", "cluster_size"
    )


def build_paging_areas(edges: DataFrame, max_cells: int = 30) -> DataFrame:
    """Group cells into areas of at most ``max_cells`` cells, keeping inter-area handovers low."""
    areas = build_bounded_groups(edges, max_cells).toDF("cell_id", "paging_area_id")
    return _count_handovers_per_cell(edges).join(areas, "cell_id")


def _count_handovers_per_cell(edges: DataFrame) -> DataFrame:
    handover_count = col("in_weight") + col("out_weight")
    return graph.degrees(edges).select(
        col("node").alias("cell_id"), handover_count.alias("handover_count")
    )
