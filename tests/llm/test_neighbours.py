"""Test the nearest-neighbour block join against exhaustive search."""

import numpy as np
import pytest

from flowslice.llm import neighbours, queries, sql
from tests.llm.support import assert_matches_sql, table, write_table
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [np.nan] * 16,
    [1.0] * 15 + [-np.inf],
]


def make_edge_case_vectors() -> list[tuple]:
    """Build vectors spanning 12 orders of magnitude, with 1/3 duplicates, near ties and mixed dimensions."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 16)) * 10.0 ** rng.integers(-12, 1, (600, 1))
    vectors[::3] = rng.normal(size=16)
    vectors[1::7] = vectors[0] + rng.normal(size=(86, 16)) * 1e-5
    rows = list(enumerate(vectors.tolist(), start=-100))
    rows += [(1000 + 20 * i, vector) for i, vector in enumerate(INVALID_VECTORS)]
    return [*rows, (2000, [1.0, 2.0]), (2001, [-3.0, 1.0]), (3000, [1.0])]


def test_sample_embeddings_match_sql(spark, small_data):
    result = queries.embedding_neighbours(spark, small_data)
    assert_matches_sql(result, small_data, sql.NEAREST_NEIGHBOURS)


@pytest.mark.parametrize(
    "block_cells", [1 << 19, 200], ids=["one tile", "tiles below the count"]
)
def test_search_is_exact_for_edge_case_vectors(spark, tmp_path, block_cells):
    rows = make_edge_case_vectors()
    write_table(tmp_path, "embeddings", rows, SCHEMA)
    corpus_df = table(spark, [*rows, *rows[:50], (None, rows[0][1])], SCHEMA)
    query_df = corpus_df.filter("vec_id % 20 = 0")
    result = neighbours.nearest_neighbours(query_df, corpus_df, 20, block_cells)
    assert_matches_sql(result, tmp_path, sql.NEAREST_NEIGHBOURS)


def test_bounds_prune_most_candidate_pairs(spark):
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    quantised = neighbours.quantise(
        table(spark, enumerate(vectors.tolist()), SCHEMA)
    ).toArrow()
    rows, _ = neighbours.prune_candidate_pairs(
        *map(neighbours.QuantisedBlock.of, (quantised[:50], quantised)), count=20
    )
    assert 50 * 20 <= len(rows) <= 50 * 60


def test_handles_empty_queries_or_corpus(spark):
    non_empty_df = table(spark, [(0, [1.0])], SCHEMA)
    empty_df = table(spark, [], SCHEMA)
    assert_same_rows(neighbours.nearest_neighbours(non_empty_df, empty_df), [])
    assert_same_rows(neighbours.nearest_neighbours(empty_df, non_empty_df), [])
