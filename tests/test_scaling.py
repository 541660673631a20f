"""Tests for physical plan properties that determine scalability on a cluster."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id, when

from flowslice import LIVE_LIMITS, attribute
from flowslice.functions.clock import (
    DAY,
    SECOND,
    bucket_number,
    timestamp_ntz_lit,
    shift_time,
)
from flowslice.jobs.tables import build_slices
from flowslice.operators.bins import BIN, DAY_NUMBER, ROWS_PER_DAILY_BIN, DailyBins
from flowslice.operators.copies import COPIES_PER_CHUNK, expand_duplicates
from flowslice.operators.history import get_change_blocks
from flowslice.operators.lookup import counting_lookup, lookup, salted_lookup
from flowslice.operators.ordered import BLOCK, ROWS_PER_BLOCK
from flowslice.operators.placement import DatePartitioner
from flowslice.plans import queries as plans
from flowslice.plans.attribution import split_flows_by_cell, ranked_stays
from flowslice.plans.lookups import recent_positions
from flowslice.plans.movement import to_change_log
from flowslice.reports import queries as reports
from flowslice.session import get_shared_dir
from flowslice.sources.feed_csv import validate_lines, read_lines
from flowslice.sources.tables import read_feeds, read_positions
from tests.support import assert_same_rows, at

# Thresholds under which Spark treats the test data as it would treat terabytes.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


@pytest.fixture
def skewed_positions(spark):
    """Two weeks of skewed data: one user moves every 12 seconds, another has only duplicates."""
    user_type = col("id") % 3
    seconds = when(user_type == 1, 0).otherwise(col("id") * 4)
    user_id = (
        when(user_type == 0, "mover")
        .when(user_type == 1, "stuck")
        .otherwise(F.hex(col("id") % 997))
    )
    return spark.range(300_000).select(
        shift_time(timestamp_ntz_lit(at("00:00")), seconds, SECOND).alias(
            "arrival_time"
        ),
        user_id.alias("user_id"),
        F.hex(seconds % 7).alias("cell_id"),
    )


def make_moving_user_flows(spark, count: int, start: str, end: str):
    return spark.range(0, count, 1, 8).select(
        timestamp_ntz_lit(at(start)).alias("flow_start_time"),
        timestamp_ntz_lit(at(end)).alias("flow_end_time"),
        lit("f").alias("flow_id"),
        when(col("id") >= 0, "mover").alias("user_id"),
        col("id").alias("bytes"),
    )


def max_group_size(df, *keys) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_attribution_prunes_columns_and_pushes_down_filters(spark, small_data, plan_of):
    plan = plan_of(attribute(*read_feeds(spark, small_data)))
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert pushed_filters and all(
        "IsNotNull(user_id)" in filters for filters in pushed_filters
    )
    assert "received_time" not in plan


def shuffle_keys(plan: str) -> list[str]:
    """Return the partition keys of each hash shuffle in a formatted plan, in bottom-up order."""
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\w+", "", keys) for keys in shuffles]


def test_partitioning_slices_by_date_adds_no_shuffle(spark, small_data, plan_of):
    plan = plan_of(attribute(*read_feeds(spark, small_data), by_date=True))
    assert len(re.findall(r"\) Exchange\n", plan)) == 8


def test_slice_table_has_about_one_file_per_task_or_date(
    spark, small_data, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 8})
    build_slices(*read_feeds(spark, small_data), str(tmp_path))
    files = list((tmp_path / "slices").rglob("*.parquet"))
    partition_dirs = {file.parent for file in files}
    assert len(partition_dirs) >= 14 and len(files) < len(partition_dirs) + 8


def test_skewed_date_is_balanced_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 8})
    seconds = when(col("id") % 2 == 0, 0).otherwise(col("id") * 4)
    df = spark.range(400_000).withColumn(
        "time", shift_time(timestamp_ntz_lit(at("00:00")), seconds, SECOND)
    )
    shuffled_df = DatePartitioner.fit(df, ["time", "id"], "time").shuffle(df)
    assert (
        max_group_size(shuffled_df.select(spark_partition_id().alias("task")), "task")
        < 55_000
    )


@pytest.mark.parametrize("limits", [None, LIVE_LIMITS])
def test_flows_are_shuffled_once_before_join_and_once_after(
    spark, small_data, plan_of, limits
):
    plan = plan_of(attribute(*read_feeds(spark, small_data), limits=limits))
    keys = shuffle_keys(plan)
    inputs = re.findall(r"\) Exchange\nInput .*", plan)
    flow_shuffle_keys = [
        key for key, cols in zip(keys, inputs, strict=True) if "flow_id" in cols
    ]
    assert flow_shuffle_keys == ["user_id, _bin", "flow_end_time, flow_id, user_id"]
    assert keys[-1] == flow_shuffle_keys[-1]
    assert len(keys) == 8


def test_csv_lines_are_read_without_shuffle(spark, tmp_path, plan_of):
    (tmp_path / "cp.csv").write_text("header")
    assert "Exchange" not in plan_of(validate_lines(read_lines(spark, str(tmp_path))))


def test_top_n_applies_partial_limit_before_shuffle(spark, small_data, plan_of):
    for result_df in (
        recent_positions(read_positions(spark, small_data)),
        reports.top_users_per_cell(spark, small_data),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", plan_of(result_df))


def test_window_partition_size_is_bounded_for_hot_user(skewed_positions):
    blocks_df = get_change_blocks(to_change_log(skewed_positions))
    assert max_group_size(blocks_df, "user_id", BLOCK) < 2 * ROWS_PER_BLOCK


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["few slots", "too many"])
def test_join_bin_size_is_bounded_for_hot_user(
    skewed_positions, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("flowslice.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    moving_df = skewed_positions.filter("user_id != 'stuck'")
    dated_df = moving_df.withColumn(DAY_NUMBER, bucket_number("arrival_time", DAY))
    binned_df = DailyBins.fit(moving_df, "user_id", "arrival_time").assign(
        dated_df, "arrival_time"
    )
    assert max_group_size(binned_df, "user_id", BIN) < 2 * ROWS_PER_DAILY_BIN


def test_limits_prune_hot_user_stays_before_shuffle(spark, skewed_positions):
    flow_df = make_moving_user_flows(spark, 1, "01:00", "21:00")
    assert ranked_stays(flow_df, skewed_positions, depth=20).count() == 21


def test_duplicate_expansion_is_distributed_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    counts_df = spark.range(1).withColumn("copies", lit(40 * COPIES_PER_CHUNK))
    expanded_df = expand_duplicates(counts_df, ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert max_group_size(expanded_df, "task") < 20 * COPIES_PER_CHUNK


def test_flow_burst_in_one_bin_uses_skew_join(
    spark, configure, plan_of, skewed_positions
):
    configure(LARGE_SCALE_SETTINGS)
    burst_df = make_moving_user_flows(spark, 100_000, "01:00:00", "01:00:05")
    totals_df = split_flows_by_cell(burst_df, skewed_positions).agg(
        F.count("*"), F.sum("flow_bytes")
    )
    assert totals_df.collect() == [(100_000, sum(range(100_000)))]
    assert "skew=true" in plan_of(totals_df)


def test_hot_user_lookup_in_aggregate_uses_skew_join(
    configure, plan_of, skewed_positions
):
    configure(LARGE_SCALE_SETTINGS)
    first_seen_df = skewed_positions.groupBy("user_id").agg(
        F.min("arrival_time").alias("first")
    )
    joined_df = lookup(skewed_positions, first_seen_df, ["user_id"], "left")
    totals_df = joined_df.agg(count_if(col("arrival_time") >= col("first")))
    assert totals_df.collect() == [(300_000,)]
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "join",
    [partial(salted_lookup, count="count"), counting_lookup],
    ids=["counted", "counting"],
)
def test_salting_splits_hot_key_without_aqe(spark, configure, monkeypatch, join, how):
    configure({**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.enabled": False})
    monkeypatch.setattr("flowslice.operators.lookup.BROADCAST_BYTES", 100)
    monkeypatch.setattr("flowslice.operators.lookup.ROWS_PER_SALT", 100)
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500, 7)) AS key", "id"
    )
    counts_df = df.filter("key < 400").groupBy("key").count()
    duplicated_df = counts_df.union(counts_df)
    for lookup_df in (duplicated_df, counts_df):
        joined_df = join(df, lookup_df, "key", spread_by=col("id"), how=how)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    partition_ids = joined_df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < 3000


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
