"""Partition a weighted graph into size-bounded groups by greedy edge contraction.

The sequential algorithm visits edges by descending weight and merges the groups at an edge's
endpoints if their combined size is within the limit. Here each task runs that algorithm on one
region of the graph and resolves the edges that nothing outside the region can affect. The graph is
then contracted and repartitioned until no edges remain. Region boundaries affect the number of
iterations, not the result.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from flowslice.operators.graph import degrees, undirected
from flowslice.operators.ranking import top_n_per_group
from flowslice.session import materialize_as_table, distribute_package

# Each iteration uses only a group's top edges, which caps the rows a hub sends to one task.
EDGES_PER_GROUP = 200
EDGES_PER_REGION = 1_000_000

# A group's name and size.
Group = tuple[str, int]


def build_bounded_groups(edges: DataFrame, max_size: int) -> DataFrame:
    """Assign each ``node`` to a ``group`` of at most ``max_size``, named after its smallest node.

    Edges are prioritized by their total weight in both directions, with ties broken by the smaller
    and then the larger node. Regions are ranges of node names, so few iterations are needed when
    neighbours have similar names.
    """
    distribute_package(edges.sparkSession)
    members = degrees(edges).select("node", col("node").alias("group"))
    priority = struct((-col("weight")).alias("lightness"), "src", "dst").alias("turn")
    links = undirected(edges).select(
        priority, _singleton_group("src"), _singleton_group("dst")
    )
    while num_links := (
        links := materialize_as_table(_get_mergeable_links(links, max_size))
    ).count():
        num_regions = num_links // EDGES_PER_REGION + 1
        merges = materialize_as_table(_decide_by_region(links, num_regions, max_size))
        links = _remap_column(_remap_column(links, "src", merges), "dst", merges)
        remapped_members = _remap_column(
            members, "group", merges.select("old.name", "new.name")
        )
        members = materialize_as_table(remapped_members)
    return members


def find_safe_merges(
    links: Iterable[tuple[Group, Group, bool]], max_size: int
) -> dict[Group, Group]:
    """Map each group that can safely be merged within a region to its merged group.

    ``links`` must be in priority order, each flagged with whether both endpoints are in the region.
    A cross-region link may or may not grow its groups, so they are unresolved from then on, as is
    every group that might still merge with one of them. Sizes only grow, so a link that exceeds
    ``max_size`` with the locally known sizes can safely be rejected.
    """
    parents: dict[Group, Group] = {}
    input_groups: set[Group] = set()
    unresolved: set[Group] = set()

    def find_root(group: Group) -> Group:
        while group in parents:
            group = parents[group]
        return group

    for src, dst, is_internal in links:
        input_groups.update((src, dst))
        left, right = find_root(src), find_root(dst)
        if left == right or left[1] + right[1] > max_size:
            continue
        if is_internal and unresolved.isdisjoint((left, right)):
            parents[left] = parents[right] = (
                min(left[0], right[0]),
                left[1] + right[1],
            )
        else:
            unresolved.update((left, right))
    return {group: find_root(group) for group in input_groups.intersection(parents)}


def _singleton_group(node_col: str) -> Column:
    """Build a single-node group. The struct includes the size to avoid joining a size table."""
    return struct(col(node_col).alias("name"), lit(1).cast("long").alias("size")).alias(
        node_col
    )


def _get_mergeable_links(links: DataFrame, max_size: int) -> DataFrame:
    """Keep the top-priority link per mergeable pair of groups. The rest cannot affect the result."""
    return (
        links.where(f"src != dst AND src.size + dst.size <= {max_size}")
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(F.min("turn").alias("turn"))
    )


def _decide_by_region(links: DataFrame, num_regions: int, max_size: int) -> DataFrame:
    """Find the safe merges in each region, as a mapping from ``old`` to ``new`` group.

    Each group is assigned to the region of its top-priority link. Both endpoints of the graph's
    top-priority link are therefore co-located, so every iteration makes progress.
    """
    endpoints = links.withColumn("own", explode(array("src.name", "dst.name")))
    top_priority = first("turn").over(Window.partitionBy("own").orderBy("turn"))
    partitioned_links = (
        top_n_per_group(endpoints, ["own"], ["turn"], EDGES_PER_GROUP, "place")
        .withColumn("first", top_priority)
        .repartitionByRange(num_regions, "first.src", "first.dst")
        .sortWithinPartitions("turn")
        .select("src", "dst")
    )

    def find_region_merges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            [tuple(group.values()) for group in link.values()]
            for batch in batches
            for link in batch.to_pylist()
        )
        # A link appears once for each of its endpoints in this region.
        ordered_links = (
            (*pair, len(list(occurrences)) == 2) for pair, occurrences in groupby(pairs)
        )
        merges = find_safe_merges(ordered_links, max_size)
        columns = [
            pa.array(list(groups), arrow_type) for groups in (merges, merges.values())
        ]
        yield pa.record_batch(columns, ["old", "new"])

    group_type = links.schema["src"].dataType
    arrow_type = to_arrow_type(group_type)
    return partitioned_links.mapInArrow(
        find_region_merges, StructType().add("old", group_type).add("new", group_type)
    )


def _remap_column(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    joined_df = df.join(mapping_df.toDF(column, "new"), column, "left")
    return joined_df.withColumn(column, coalesce("new", column)).select(*df.columns)
