"""PageRank iterations do not shuffle the edges when the node values can be broadcast."""

import re

import pytest

from flowslice.operators import graph
from tests.support import create_df, collect_rows


def test_edges_are_shuffled_only_above_broadcast_threshold(
    spark, stored_by, plan_of, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2)]
    edges = create_df(spark, rows, "src string, dst string, weight bigint")
    materialized_dfs = stored_by(graph, "materialize_as_table")
    scores = dict(collect_rows(graph.page_rank(edges), "node", "score"))
    assert not re.search(r"\) Exchange\nInput .*share", plan_of(materialized_dfs[-1]))
    monkeypatch.setattr("flowslice.operators.lookup.BROADCAST_BYTES", 0)
    assert dict(collect_rows(graph.page_rank(edges), "node", "score")) == pytest.approx(
        scores
    )
