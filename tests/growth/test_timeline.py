"""Sub-flows computed with limits take one shuffle and match the generic join."""

from datetime import timedelta

from flowslice.feeds import FLOWS, POSITIONS
from flowslice.operators import timeline
from flowslice.plans import attribution
from flowslice.plans.attribution import SUB_FLOW_COLUMNS, Limits
from flowslice.plans.movement import to_change_log
from tests.support import assert_same_rows, at, create_df


def test_sub_flows_match_generic_join(crowded_feeds):
    limits = Limits(max_positions=6, history=timedelta(minutes=15))
    ranked = attribution.ranked_stays(*crowded_feeds).filter(limits.admit_stay())
    expected = attribution.name_sub_flows(ranked).select(*SUB_FLOW_COLUMNS)
    assert_same_rows(attribution.sub_flows(*crowded_feeds, limits), expected)


def test_unskewed_users_are_shuffled_once(spark, plan_of):
    flows = create_df(spark, [(at("10:20"), at("10:25"), "f", "u", 1)], FLOWS.schema)
    positions = create_df(spark, [(at("10:00"), "u", "a")], POSITIONS.schema)
    sub_flows = attribution.sub_flows(flows, positions, Limits())
    assert plan_of(sub_flows).count(") Exchange\n") == 1
    assert_same_rows(sub_flows.select("sub_flow_id", "cell_id"), [("f-0", "a")])


def test_skewed_facts_are_split_across_buckets(spark, stored_by, monkeypatch):
    monkeypatch.setattr(timeline, "FACTS_PER_LOT", 1000)
    fact = create_df(spark, [("u", at("10:25"))], "user_id string, time timestamp_ntz")
    log = to_change_log(
        create_df(spark, [(at("10:00", -90), "u", "a")], POSITIONS.schema)
    )
    grouped_dfs = stored_by(timeline, "_grouped")
    joined = timeline.join_recent_changes(
        log, spark.range(30_000).crossJoin(fact).drop("id"), "time", 2
    )
    assert_same_rows(joined.groupBy("cell_id").count(), [("a", 30_000)])
    assert (
        grouped_dfs[-1].groupBy(timeline.LOT).count().filter("count > 2000").isEmpty()
    )
