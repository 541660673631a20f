"""Fit each model on a data directory. Predictive models hold out data for evaluation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, second

from flowslice.feeds import FLOWS
from flowslice.functions.clock import timestamp_ntz_lit
from flowslice.models import (
    cell_rates,
    forecast,
    network,
    profiles,
    unusual_users,
    volumes,
    whereabouts,
)
from flowslice.reports.cells import half_hour_totals
from flowslice.session import materialize_as_table
from flowslice.sources.tables import read_feeds, read_flows, read_positions

LEARN_FROM = date(2025, 3, 3)
TEST_FROM = datetime(2025, 3, 14)
HELD_OUT_SECOND = 7


def fit_cell_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-cell data rates with ten iterations of reallocating multi-cell flow bytes."""
    return cell_rates.fit_cell_rates(*read_feeds(spark, data_dir))


def handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's centrality in the handover graph."""
    return network.compute_centrality(
        network.build_handover_graph(read_positions(spark, data_dir))
    )


def handover_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of cells connected by frequent handovers."""
    return network.find_tuning_clusters(
        network.build_handover_graph(read_positions(spark, data_dir))
    )


def plan_paging_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build paging areas of at most 30 cells with few handovers between areas."""
    return network.build_paging_areas(
        network.build_handover_graph(read_positions(spark, data_dir))
    )


def forecast_cell_traffic(
    spark: SparkSession,
    data_dir: str,
    train_start: date = LEARN_FROM,
    test_start: datetime = TEST_FROM,
) -> DataFrame:
    """Return each cell's forecast and actual traffic for the three days from ``test_start``."""
    totals = materialize_as_table(half_hour_totals(*read_feeds(spark, data_dir)))
    return forecast.forecast_traffic(totals, train_start, test_start.date(), days=3)


def cluster_cell_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into four types by daily activity profile."""
    return profiles.cluster_profiles(
        profiles.build_activity_profiles(*read_feeds(spark, data_dir))
    )


def predict_next_cell(
    spark: SparkSession, data_dir: str, test_start: datetime = TEST_FROM
) -> DataFrame:
    """Predict the next cell for each user and source cell, and count the correct predictions."""
    return whereabouts.predict_next_cell(read_positions(spark, data_dir), test_start)


def impute_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cells and the held-out cells of positions at 7 seconds past the minute."""
    is_held_out = second("arrival_time") == HELD_OUT_SECOND
    return whereabouts.impute_cells(read_positions(spark, data_dir), is_held_out)


def impute_flow_bytes(
    spark: SparkSession, data_dir: str, test_start: datetime = TEST_FROM
) -> DataFrame:
    """Estimate bytes for flows with missing or negative bytes, and for the held-out flows."""
    flows = read_flows(spark, data_dir).select(*FLOWS.columns)
    is_training = col("flow_end_time") < timestamp_ntz_lit(test_start)
    volume = col("bytes")
    needs_prediction = volume.isNull() | (volume < 0) | ((volume > 0) & ~is_training)
    return volumes.predict_bytes(
        flows.filter(is_training), flows.filter(needs_prediction)
    )


def detect_unusual_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user-days by deviation from the user's baseline, most anomalous first."""
    return unusual_users.rank_anomalous_days(*read_feeds(spark, data_dir))
