"""Merging a batch of positions requires no map-side sort."""

import re

from flowslice.feeds import POSITIONS
from flowslice.jobs import stay_history
from tests.support import assert_same_rows, at, create_df


def test_merge_deduplicates_without_sort_aggregate(spark, tmp_path, stored_by, plan_of):
    materialized_dfs = stored_by(stay_history, "materialize")
    history = stay_history.StayHistory(spark, str(tmp_path))
    batch = [(at("10:00"), "u", None), (at("11:00"), "u", "a")] * 2
    history.merge(create_df(spark, batch, POSITIONS.schema), "first")
    assert not re.search(r"max\(stored", plan_of(materialized_dfs[0]))
    stays = history.read("first").select("cell_id", "departure_time")
    assert_same_rows(stays, [(None, at("11:00")), ("a", None)])
