"""Exact top-k inner product search using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks and quantised once. Each pair of blocks
forms a tile. Multiplying a tile's quantised codes approximates every inner product within a known
error bound, which prunes nearly all pairs. The remaining pairs are rescored in double precision,
and each query's per-tile top-k lists are merged with a heap. The bounds are conservative, so the
result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    rint,
    sequence,
    size,
    transform,
    xxhash64,
)

from flowslice.llm.tasks import to_list_array
from flowslice.session import materialize_as_table, distribute_package

MAX_QUANTISED_VALUE = 127

# Inner products of quantised codes are exact in single precision up to this many dimensions.
SINGLE_PRECISION_DIMENSIONS = 2**24 // MAX_QUANTISED_VALUE**2

# Padding added to each error bound, relative to the vector's norm, to cover rounding error.
ROUNDING_TOLERANCE = 1e-9

# Batch sizes: elements per intermediate matrix and rows per output batch, respectively.
CELLS_PER_STEP = 1 << 19
TOP_K_SCHEMA = 10_000

LIST_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 20,
    block_cells: int = 1 << 19,
) -> DataFrame:
    """Return the top ``count`` candidates per query by inner product, as `RESULT_SCHEMA`.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Candidates with the
    query's own id are excluded, ties are broken by ascending id, and only vectors of the same
    dimension are compared. Rows with a null id are dropped, as are vectors that are null, empty
    or zero or contain a null or non-finite component. Rows are deduplicated, and queries with the
    same id share one ranking.

    Each block holds about ``block_cells`` vector components. Blocks are assigned by hash, so
    groups of identical vectors do not cause skew. Neither input is broadcast.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    distribute_package(queries.sparkSession)
    left, num_left_blocks = _build_quantised_blocks(queries, block_cells)
    right, num_right_blocks = _build_quantised_blocks(candidates, block_cells)
    left = left.withColumns(
        {"row": col("block"), "column": _explode_block_ids(num_right_blocks)}
    )
    right = right.withColumns(
        {"row": _explode_block_ids(num_left_blocks), "column": col("block")}
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, count)

    # Tiles are small but compute-heavy, so partitions must not be coalesced by size.
    tile_keys = ["dimensions", "row", "column"]
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (left, right)
    )
    tile_top_k = left.cogroup(right).applyInArrow(search, LIST_SCHEMA)
    by_query = tile_top_k.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(partial(_merge_top_k, count=count), RESULT_SCHEMA)


def quantise(vectors: DataFrame) -> DataFrame:
    """Add int8 ``codes`` to each distinct valid vector, so ``scale * codes`` approximates it."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    max_abs = greatest(array_max(vector), -array_min(vector)).cast("double")
    codes = transform(
        vector, lambda x: rint(x / col("largest") * MAX_QUANTISED_VALUE).cast("byte")
    )
    return (
        vectors.select(col("vec_id").cast("long"), vector, max_abs.alias("largest"))
        .filter(col("vec_id").isNotNull() & is_finite & (col("largest") > 0))
        .distinct()
        .withColumns({"codes": codes, "scale": col("largest") / MAX_QUANTISED_VALUE})
        .drop("largest")
    )


@dataclass(frozen=True)
class QuantisedBlock:
    """Quantised vectors of equal dimension. ``errors`` holds their quantisation error norms."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> QuantisedBlock:
        vectors, codes = (
            rows[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            for name in ("embedding", "codes")
        )
        vectors = vectors.astype(np.float64)
        scales = rows["scale"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        errors = (
            np.linalg.norm(vectors - codes * scales[:, None], axis=1)
            + ROUNDING_TOLERANCE * norms
        )
        # BLAS has no integer matmul, so use a float type wide enough to keep the products exact.
        dtype = (
            np.float32 if codes.shape[1] <= SINGLE_PRECISION_DIMENSIONS else np.float64
        )
        return cls(
            rows["vec_id"].to_numpy(),
            vectors,
            codes.astype(dtype),
            scales,
            norms,
            errors,
        )


def prune_candidate_pairs(
    queries: QuantisedBlock, candidates: QuantisedBlock, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of the pairs that could be in a query's top ``count``.

    A pair is kept if its upper bound reaches the query's ``count``-th largest lower bound. If ``q``
    and ``c`` have quantisation errors ``e`` and ``f``, the Cauchy-Schwarz inequality puts their
    inner product within ``|e| |c| + (|q| + |e|) |f|`` of the quantised estimate.
    """
    estimate = (queries.codes @ candidates.codes.T) * np.outer(
        queries.scales, candidates.scales
    )
    weights = np.column_stack([queries.errors, queries.norms + queries.errors])
    margin = weights @ np.stack([candidates.norms, candidates.errors])
    is_not_self = queries.ids[:, None] != candidates.ids
    kth = max(len(candidates.ids) - count, 0)
    threshold = np.partition(
        np.where(is_not_self, estimate - margin, -np.inf), kth, axis=1
    )[:, kth]
    return np.nonzero(is_not_self & (estimate + margin >= threshold[:, None]))


def _build_quantised_blocks(
    vectors: DataFrame, block_cells: int
) -> tuple[DataFrame, int]:
    quantised = materialize_as_table(
        quantise(vectors).withColumn("dimensions", size("codes"))
    )
    num_blocks = (quantised.agg(F.sum("dimensions")).first()[0] or 0) // block_cells + 1
    block_id = pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)).cast("int")
    return quantised.withColumn("block", block_id), num_blocks


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, count: int
) -> pa.Table:
    if not len(query_rows) or not len(candidate_rows):
        ids_type = pa.list_(pa.int64())
        scores_type = pa.list_(pa.float64())
        return pa.schema(
            {"query_id": pa.int64(), "vec_ids": ids_type, "scores": scores_type}
        ).empty_table()
    candidates = QuantisedBlock.of(candidate_rows)
    step = max(CELLS_PER_STEP // len(candidate_rows), 1)
    batches = (
        QuantisedBlock.of(query_rows.slice(start, step))
        for start in range(0, len(query_rows), step)
    )
    return pa.concat_tables(
        _compute_top_k(batch, candidates, count) for batch in batches
    )


def _compute_top_k(
    queries: QuantisedBlock, candidates: QuantisedBlock, count: int
) -> pa.Table:
    rows, columns = prune_candidate_pairs(queries, candidates, count)
    # Sum in component order so that identical vectors get identical scores in every tile.
    scores = np.zeros(len(rows))
    for left, right in zip(queries.vectors.T, candidates.vectors.T):
        scores += left[rows] * right[columns]
    ids = candidates.ids[columns]
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top_k = np.lexsort((ids, -scores, rows))[ranks < count]
    offsets = np.searchsorted(rows[top_k], np.arange(len(queries.ids) + 1))
    list_columns = {
        "vec_ids": to_list_array(offsets, ids[top_k]),
        "scores": to_list_array(offsets, scores[top_k]),
    }
    return pa.table({"query_id": queries.ids, **list_columns})


def _merge_top_k(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Merge per-tile results one query at a time, using a heap of ``count`` entries."""
    tile_results = (row for batch in batches for row in batch.to_pylist())
    ranked = (
        (query_id, rank, -negated_id, score)
        for query_id, rows in groupby(tile_results, itemgetter("query_id"))
        for rank, (score, negated_id) in enumerate(
            heapq.nlargest(count, _iter_scored_candidates(rows)), 1
        )
    )
    types = [pa.int64(), pa.int32(), pa.int64(), pa.float64()]
    while results := list(islice(ranked, TOP_K_SCHEMA)):
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*results), types)
        ]
        yield pa.record_batch(columns, ["query_id", "rank", "vec_id", "score"])


def _iter_scored_candidates(
    tile_results: Iterable[dict],
) -> Iterator[tuple[float, int]]:
    for row in tile_results:
        yield from (
            (score, -vec_id) for score, vec_id in zip(row["scores"], row["vec_ids"])
        )
