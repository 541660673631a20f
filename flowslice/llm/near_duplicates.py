"""Cluster documents whose texts are exact or near duplicates.

Two texts share an edge if their `order_minhash.similarity` reaches a threshold, and each connected
component is a duplicate cluster (a *class* in the API). No step generates all pairs in a bucket or
collects a whole bucket in one task:

1. Deduplicate identical texts into one *node* and compute its Order MinHash sketch.
2. Bucket nodes by sketch band, and verify each against its bucket's centre by sequence alignment.
3. Buckets that still span several clusters may have missed edges. Run an exact search on their
   members' rarest k-mers (prefix filtering), pairing only nodes from different clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    unhex,
    xxhash64,
)

from flowslice.llm import order_minhash
from flowslice.llm.order_minhash import (
    EPSILON,
    PARITY_WORDS,
    OrderMinHash,
    label_occurrences,
)
from flowslice.llm.tables import repartition_small_input, sanitize_text
from flowslice.llm.tasks import (
    to_list_array,
    sizes_to_offsets,
    limit_arrow_batch_bytes,
    to_struct_array,
    make_text_udf,
)
from flowslice.operators.graph import connected_components
from flowslice.operators.lookup import (
    broadcast_if_small,
    counting_lookup,
    salted_join,
    salted_lookup,
)
from flowslice.session import materialize_as_table

LINKS_PER_TASK = 1_000_000
NODES_PER_TILE_SIDE = 2000


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Near-duplicate detection over rows with a ``doc_id`` and a ``text``.

    Null text is treated as empty. Texts without words only match exact duplicates. Rows are keyed
    by their text, so ids may be duplicated or null; other columns do not affect matching.
    """

    threshold: float = 0.8
    sketcher: OrderMinHash = OrderMinHash()

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` per row."""
        duplicates = self._grouped_texts(documents)
        rows = documents.select("doc_id", _text_digest().alias("digest"))
        return salted_lookup(
            rows, duplicates, "digest", "copies", col("doc_id"), "left"
        ).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to one row per cluster, keeping all columns of a row with the minimum id."""
        duplicates = self._grouped_texts(documents)
        rows = documents.select(
            struct("*").alias("row"), _text_digest().alias("digest")
        )
        digest_counts = duplicates.select("digest", "copies")
        singletons = salted_lookup(
            rows, digest_counts, "digest", "copies", col("row.doc_id"), "left_anti"
        )
        representative_keys = duplicates.filter("is_first").select("digest", "first_id")
        representatives = _select_representative_rows(
            rows, broadcast_if_small(representative_keys)
        )
        return singletons.select("row.*").union(representatives.select("row.*"))

    def _grouped_texts(self, documents: DataFrame) -> DataFrame:
        """Return the distinct texts that belong to a cluster with more than one row."""
        with limit_arrow_batch_bytes(documents.sparkSession):
            nodes = materialize_as_table(self._nodes(documents))
            return materialize_as_table(
                _describe_classes(nodes, self._roots(nodes, documents))
            )

    def _roots(self, nodes: DataFrame, documents: DataFrame) -> DataFrame:
        """Map each ``node`` that has an edge to the ``root`` of its cluster."""
        members = materialize_as_table(_find_bucket_collisions(nodes))
        texts = materialize_as_table(_get_candidate_texts(members, nodes, documents))
        roots = _connected_components(
            self._aligned(_pair_with_bucket_centres(members), texts)
        )
        unresolved = materialize_as_table(_find_unresolved_nodes(members, roots, nodes))
        new_edges = self._aligned(self._exact_candidates(unresolved, texts), texts)
        return (
            roots
            if new_edges.isEmpty()
            else _connected_components(new_edges.union(roots))
        )

    def _nodes(self, documents: DataFrame) -> DataFrame:
        """Return a node id and sketch per distinct text. Sketches are shuffled instead of texts."""
        sketch_type = "struct<size: long, bands: array<long>, parity: array<long>>"
        sketch = make_text_udf(self._sketch, sketch_type)(sanitize_text())
        return (
            repartition_small_input(documents)
            .select("doc_id", _text_digest().alias("digest"), sketch.alias("sketch"))
            .groupBy("digest", "sketch")
            .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
            .select("digest", "first_id", "copies", "sketch.*")
            .withColumn("node", monotonically_increasing_id())
        )

    def _aligned(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``(src, dst)`` pairs verified by alignment. ``dst`` may be heavily skewed."""
        pairs = materialize_as_table(candidates)
        pair_keys = broadcast_if_small(pairs)
        sources, targets = (
            texts.toDF(key, f"{key}_text").join(pair_keys, key, "left_semi")
            for key in ("src", "dst")
        )
        with_source = pairs.join(sources.hint("merge"), "src")
        text_pairs = counting_lookup(
            with_source, targets, "dst", col("src"), sized_by=pairs
        )
        similarity = make_text_udf(self._similarities, "double")("src_text", "dst_text")
        scored_pairs = text_pairs.select("src", "dst", similarity.alias("similarity"))
        return (
            materialize_as_table(scored_pairs)
            .filter("similarity > 0")
            .select("src", "dst")
        )

    def _exact_candidates(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Return a superset of the edges between ``unresolved`` nodes in different clusters.

        Uses prefix filtering with k-mers ordered globally, rarest first. From their first shared
        k-mer, both texts must have enough ``remaining`` to reach the threshold. Boilerplate sorts
        last, so it generates no pairs, and nodes in a k-mer's largest cluster are never joined to
        each other. Each k-mer's comparisons are partitioned into tiles to spread them across tasks.
        """
        prefix_postings = materialize_as_table(self._leading_kmers(unresolved, texts))
        cross_cluster_kmers = (
            prefix_postings.groupBy("kmer", "count", "root")
            .agg(count("*").alias("nodes"), F.min("size").alias("size"))
            .groupBy("kmer", "count")
            .agg(
                count("*").alias("classes"),
                F.max(struct("nodes", "root"))["root"].alias("largest"),
                F.min("size").alias("least_size"),
                ceil((F.sum("nodes") - F.max("nodes")) / NODES_PER_TILE_SIDE).alias(
                    "rows"
                ),
                ceil(F.sum("nodes") / NODES_PER_TILE_SIDE).alias("columns"),
            )
            .filter("classes > 1")
        )
        candidates = materialize_as_table(
            salted_join(
                prefix_postings, cross_cluster_kmers, "kmer", "count", col("node")
            )
            .filter(col("remaining") >= self._needed(col("size") + col("least_size")))
            .join(broadcast_if_small(unresolved.select("node", "parity")), "node")
        )
        total_size = col("a.size") + col("b.size")
        hamming_terms = (
            f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
            for word in range(PARITY_WORDS)
        )
        max_overlap = least(
            "a.remaining",
            "b.remaining",
            (total_size - expr(" + ".join(hamming_terms))) / 2,
        )
        return (
            _assign_tiles(candidates.filter("root != largest"), "rows", "columns")
            .alias("a")
            .join(
                _assign_tiles(candidates, "columns", "rows").alias("b"),
                ["kmer", "rows", "columns"],
            )
            .filter("b.root = b.largest OR a.root < b.root")
            .filter(max_overlap >= self._needed(total_size))
            .selectExpr(
                "greatest(a.node, b.node) AS src", "least(a.node, b.node) AS dst"
            )
            .distinct()
        )

    def _leading_kmers(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each node's prefix: the k-mers that could be the first it shares with a match."""
        kmers_udf = make_text_udf(self._labelled_kmers, "array<long>")
        node_info = broadcast_if_small(unresolved.select("node", "root", "size"))
        sequences = texts.join(node_info, "node").select(
            "node", kmers_udf("text").alias("kmers")
        )
        postings = sequences.select("node", explode_outer("kmers").alias("kmer"))
        shared_kmers = materialize_as_table(
            postings.groupBy("kmer").count().filter("count > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "kmer")
        return (
            salted_lookup(postings, shared_kmers, "kmer", "count", col("node"))
            .withColumn("remaining", row_number().over(frequency_window))
            .join(node_info, "node")
            .filter(col("remaining") >= self.threshold * col("size") - EPSILON)
        )

    def _needed(self, total_size: Column) -> Column:
        """Return the minimum overlap required of two texts with ``total_size`` k-mers combined."""
        return total_size * self.threshold / (1 + self.threshold) - EPSILON

    def _labelled(self, texts: pa.Array) -> list[np.ndarray]:
        return list(map(label_occurrences, self.sketcher.kmers(texts.to_pylist())))

    def _labelled_kmers(self, texts: pa.Array) -> pa.Array:
        return _to_int64_list_array(self._labelled(texts))

    def _sketch(self, texts: pa.Array) -> pa.Array:
        sequences = self._labelled(texts)
        return to_struct_array(
            size=pa.array(map(len, sequences), pa.int64()),
            bands=_to_int64_list_array(list(map(self.sketcher.band_keys, sequences))),
            parity=_to_int64_list_array(
                list(map(order_minhash.parity_bits, sequences))
            ),
        )

    def _similarities(self, left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(
            self.sketcher.kmers(left.to_pylist()),
            self.sketcher.kmers(right.to_pylist()),
        )
        similarities = (
            order_minhash.similarity(*pair, self.threshold) for pair in pairs
        )
        return pa.array(similarities, pa.float64())


def _text_digest() -> Column:
    return unhex(md5(coalesce(col("text").cast("string"), lit(""))))


def _select_representative_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """For each ``digest`` in ``keys``, select one matching ``row`` whose id is ``first_id``."""
    matched_rows = rows.join(keys, "digest")
    return matched_rows.filter("row.doc_id <=> first_id").dropDuplicates(["digest"])


def _assign_tiles(nodes: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
    """Hash-partition nodes along one tile axis and replicate them along the other.

    Both columns hold tile counts on input and are replaced with tile indices.
    """
    salted = nodes.withColumn(hash_col, pmod(xxhash64("node"), col(hash_col)))
    return salted.withColumn(
        explode_col, explode(sequence(lit(0), col(explode_col) - 1))
    )


def _to_int64_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate(
        [np.empty(0, np.int64), *(array.view(np.int64) for array in arrays)]
    )
    return to_list_array(sizes_to_offsets([len(array) for array in arrays]), values)


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``bucket`` and the member ``count`` for buckets with more than one node."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = materialize_as_table(
        members.groupBy("bucket").count().filter("count > 1")
    )
    return salted_lookup(members, shared_buckets, "bucket", "count", col("node"))


def _get_candidate_texts(
    members: DataFrame, nodes: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the ``text`` of each ``node`` that shares a bucket. Later steps only need these."""
    colliding_nodes = nodes.join(
        broadcast_if_small(members.select("node")), "node", "left_semi"
    )
    candidate_keys = materialize_as_table(
        colliding_nodes.select("digest", "first_id", "node")
    )
    rows = documents.select(
        struct("doc_id", "text").alias("row"), _text_digest().alias("digest")
    )
    representatives = _select_representative_rows(
        rows, broadcast_if_small(candidate_keys)
    )
    return representatives.select("node", sanitize_text("row.text").alias("text"))


def _connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to the ``root`` of its connected component.

    Contracting edges within each partition first saves most of the distributed iterations.
    """
    partitioned = edges.repartition(edges.count() // LINKS_PER_TASK + 1)
    return connected_components(
        partitioned.mapInArrow(_contract_edges, "src long, dst long, weight double")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to its local component's minimum node."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    nodes, indices = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *endpoints]), return_inverse=True
    )
    root = np.arange(len(nodes))
    edges = indices.reshape(2, -1)
    while (edges := root[edges][:, root[edges[0]] != root[edges[1]]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch(
        {"src": nodes, "dst": nodes[root], "weight": np.ones(len(nodes))}
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre, the member with the most collisions overall."""
    collisions = F.sum("count").over(Window.partitionBy("node"))
    centres = (
        members.select("bucket", "count", struct(collisions, "node").alias("standing"))
        .groupBy("bucket", "count")
        .agg(F.max("standing")["node"].alias("dst"))
    )
    pairs = salted_join(members, centres, "bucket", "count", col("node"))
    return pairs.select(col("node").alias("src"), "dst").filter("src != dst").distinct()


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_unresolved_nodes(
    members: DataFrame, roots: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple clusters and still have unverified pairs."""
    clustered = _with_roots(members.filter("count > 2"), broadcast_if_small(roots))
    spans_clusters = (F.min("root") < F.max("root")).alias("mixed")
    mixed_buckets = (
        clustered.groupBy("bucket", "count").agg(spans_clusters).filter("mixed")
    )
    mixed_members = salted_join(
        clustered, mixed_buckets, "bucket", "count", col("node")
    )
    unresolved = mixed_members.select("node", "root").distinct()
    return unresolved.join(nodes.select("node", "size", "parity"), "node")


def _describe_classes(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    texts = nodes.select("node", "digest", "first_id", "copies")
    clustered = _with_roots(texts, broadcast_if_small(roots))
    representative = F.min(struct(col("first_id").isNull(), "first_id", "node"))
    clusters = clustered.groupBy("root").agg(
        representative["first_id"].alias("class_id"),
        representative["node"].alias("first_node"),
        F.sum("copies").alias("class_size"),
    )
    duplicate_clusters = materialize_as_table(clusters.filter("class_size > 1"))
    return salted_lookup(
        clustered, duplicate_clusters, "root", "class_size", col("node")
    ).select(
        "digest",
        "first_id",
        "copies",
        "class_id",
        "class_size",
        (col("node") == col("first_node")).alias("is_first"),
    )
