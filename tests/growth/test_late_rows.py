"""Merging late rows copies the retained slices without a shuffle."""

from flowslice.jobs import queries
from flowslice.jobs.tables import SliceTable


def test_retained_slices_are_not_shuffled(
    spark, odd_data, stored_by, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    written_dfs = stored_by(SliceTable, "replace_partitions", place=1)
    queries.merge_late_rows(spark, odd_data)
    assert "hashpartitioning" not in plan_of(written_dfs[0])
