"""Test fitted models against brute force, and predictions against baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from flowslice.feeds import FLOWS, POSITIONS
from flowslice.functions.clock import timestamp_ntz_lit
from flowslice.models import forecast, profiles, queries, unusual_users, whereabouts
from flowslice.plans.sql import WITH_ALL_ROWS
from flowslice.reports.sql import WITH_MOVEMENT, WITH_TOTALS
from flowslice.sources.tables import read_feeds, read_positions
from tests.support import assert_same_rows, create_df, collect_rows, run_sql

TEST_FROM = queries.TEST_FROM


@pytest.fixture(params=["odd_data", "small_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_habits(data, odd_data):
    """Whether the data has learnable patterns; `odd_data` is random, so only shape is checked."""
    return data != odd_data


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def test_cell_rates_match_sequential_fit(spark, data):
    query = f"""{WITH_ALL_ROWS}
        SELECT flow_no, cell_id, epoch(sub_flow_end_time - sub_flow_start_time),
               flow_bytes / (flow_ms / 1000)
        FROM sub_flows WHERE flow_bytes > 0 AND cell_id IS NOT NULL"""
    flow_idx, cell_ids, seconds, flow_rate = zip(*run_sql(data, query).fetchall())
    cells, cell_idx = np.unique(np.array(cell_ids, dtype=object), return_inverse=True)
    flow_idx = np.array(flow_idx)
    seconds = np.array(seconds)
    located_bytes = np.bincount(flow_idx, seconds * flow_rate)
    active_seconds = np.bincount(cell_idx, seconds)
    rates = np.ones(len(cells))
    for _ in range(10):
        weight = seconds * rates[cell_idx]
        rates = (
            np.bincount(
                cell_idx,
                located_bytes[flow_idx]
                * weight
                / np.bincount(flow_idx, weight)[flow_idx],
            )
            / active_seconds
        )

    actual = sorted(collect_rows(queries.fit_cell_rates(spark, data)))
    assert [row[:2] for row in actual] == list(zip(cells, active_seconds))
    assert [row[2] for row in actual] == pytest.approx(rates, rel=1e-9)
    assert [row[3] for row in actual] == pytest.approx(rates * active_seconds, rel=1e-9)


def test_forecast_beats_cell_mean_baseline(spark, data, has_habits):
    totals = run_sql(data, f"{WITH_TOTALS} FROM totals").fetchall()
    traffic = {(cell, start): max(total, 0) for cell, start, total in totals}
    mean_log_bytes = defaultdict(float)
    for (cell, start), total in traffic.items():
        if datetime(2025, 3, 3) <= start < TEST_FROM:
            mean_log_bytes[cell] += math.log1p(total) / (11 * 48)
    horizon = [TEST_FROM + timedelta(minutes=30 * step) for step in range(144)]

    predictions = collect_rows(queries.forecast_cell_traffic(spark, data))
    assert_same_rows(
        [row[:3] for row in predictions],
        [
            (cell, start, traffic.get((cell, start), 0))
            for cell in mean_log_bytes
            for start in horizon
        ],
    )
    assert all(0 <= row[3] < math.inf for row in predictions)
    if has_habits:
        rmsle = root_mean_square(
            math.log1p(row[3]) - math.log1p(row[2]) for row in predictions
        )
        baseline_rmsle = root_mean_square(
            mean_log_bytes[row[0]] - math.log1p(row[2]) for row in predictions
        )
        assert rmsle <= 0.98 * baseline_rmsle


def test_held_out_traffic_does_not_leak_into_forecast(spark, small_data):
    totals = run_sql(small_data, f"{WITH_TOTALS} FROM totals").fetchall()
    perturbed = [
        (cell, start, total if start < TEST_FROM else 10**9 * (start.minute // 30))
        for cell, start, total in totals
    ]
    schema = "cell_id string, bucket_start timestamp_ntz, total_bytes bigint"
    training_period = queries.LEARN_FROM, TEST_FROM.date()
    forecasts = [
        forecast.forecast_traffic(
            create_df(spark, rows, schema), *training_period, days=3
        )
        for rows in (totals, perturbed)
    ]
    assert_same_rows(*(df.drop("actual_bytes") for df in forecasts))


def test_cell_clusters_beat_peak_quarter_day_baseline(spark, data):
    query = f"""{WITH_ALL_ROWS}
        SELECT cell_id, hour(bucket_start), sum(interval_ms) FROM slices
        WHERE cell_id IN (SELECT cell_id FROM sub_flows GROUP BY ALL HAVING count(*) >= 50)
        GROUP BY ALL"""
    hourly_ms = defaultdict(lambda: np.zeros(24))
    for cell, hour, milliseconds in run_sql(data, query).fetchall():
        hourly_ms[cell][hour] = milliseconds
    cells, peak_hours, clusters = zip(
        *collect_rows(queries.cluster_cell_profiles(spark, data))
    )
    shares = np.array([hourly_ms[cell] / hourly_ms[cell].sum() for cell in cells])

    def compute_inertia(labels):
        groups = [shares[labels == label] for label in set(labels)]
        return sum(group.var(axis=0).sum() * len(group) for group in groups)

    assert sorted(cells) == sorted(hourly_ms) and set(clusters) <= {0, 1, 2, 3}
    assert list(peak_hours) == list(shares.argmax(axis=1))
    baseline = compute_inertia(shares.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1))
    assert compute_inertia(np.array(clusters)) <= baseline * (
        0.95 if len(cells) >= 100 else 1
    )


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    profile = lit([1 / 24] * 24).alias("profile")
    uniform_profiles = spark.range(2).select(F.hex("id").alias("cell_id"), profile)
    assert_same_rows(
        profiles.cluster_profiles(uniform_profiles), [("0", 0, 0), ("1", 0, 0)]
    )


def test_next_cell_beats_most_common_destination_baseline(spark, data, has_habits):
    query = f"{WITH_MOVEMENT} SELECT * EXCLUDE (from_time) FROM handovers"
    train_counts = defaultdict(Counter)
    test_counts = defaultdict(Counter)
    for user, origin, target, time in run_sql(data, query).fetchall():
        (train_counts[origin] if time < TEST_FROM else test_counts[user, origin])[
            target
        ] += 1
    top_target = {
        origin: max(sorted(targets), key=targets.get)
        for origin, targets in train_counts.items()
    }

    predictions = collect_rows(queries.predict_next_cell(spark, data))
    assert_same_rows([row[:2] for row in predictions], list(test_counts))
    for user, origin, count, predicted, hits in predictions:
        assert (count, hits) == (
            test_counts[user, origin].total(),
            test_counts[user, origin][predicted],
        )
        assert predicted in train_counts.get(origin, [None])
    if has_habits:
        baseline_hits = sum(
            targets[top_target.get(origin)]
            for (_, origin), targets in test_counts.items()
        )
        assert sum(row[4] for row in predictions) >= 1.1 * baseline_hits


def test_held_out_handovers_do_not_leak_into_next_cell_prediction(spark, small_data):
    positions = read_positions(spark, small_data)
    is_perturbed = (col("arrival_time") >= timestamp_ntz_lit(TEST_FROM)) & (
        F.minute("arrival_time") < 30
    )
    perturbed_cell = when(is_perturbed, "leak").otherwise(col("cell_id"))
    original, perturbed = (
        {
            row[:2]: row[3]
            for row in collect_rows(whereabouts.predict_next_cell(df, TEST_FROM))
        }
        for df in (positions, positions.withColumn("cell_id", perturbed_cell))
    )
    common_keys = original.keys() & perturbed.keys()
    assert common_keys and all(original[key] == perturbed[key] for key in common_keys)


def test_imputed_cells_beat_forward_fill_baseline(spark, data, has_habits):
    query = """
        WITH known AS (
            SELECT user_id, arrival_time, max(cell_id) AS cell_id FROM positions
            WHERE cell_id IS NOT NULL AND second(arrival_time) <> 7 GROUP BY ALL
        )
        SELECT p.user_id, p.arrival_time, p.cell_id, known.cell_id FROM positions p
        ASOF LEFT JOIN known ON known.user_id = p.user_id AND known.arrival_time < p.arrival_time
        WHERE p.user_id IS NOT NULL AND (p.cell_id IS NULL OR second(p.arrival_time) = 7)"""
    rows_to_impute = run_sql(data, query).fetchall()
    imputed_rows = collect_rows(queries.impute_missing_cells(spark, data))
    predicted = {row[:2]: row[2] for row in imputed_rows}
    assert_same_rows(
        [row[:2] for row in imputed_rows], {row[:2] for row in rows_to_impute}
    )
    assert None not in predicted.values()
    if has_habits:
        hits = sum(predicted[row[:2]] == row[2] for row in rows_to_impute)
        assert hits >= 1.5 * sum(
            row[2] is not None and row[2] == row[3] for row in rows_to_impute
        )


def test_held_out_cells_do_not_leak_into_imputation(spark, odd_data):
    positions = read_positions(spark, odd_data)
    is_held_out = F.minute("arrival_time") < 20
    perturbed = positions.withColumn(
        "cell_id", when(is_held_out, "leak").otherwise(col("cell_id"))
    )
    assert_same_rows(
        whereabouts.impute_cells(perturbed, is_held_out),
        whereabouts.impute_cells(positions, is_held_out),
    )


def test_imputed_bytes_beat_global_rate_baseline(spark, data, has_habits):
    query = "SELECT * EXCLUDE (received_time) FROM flows WHERE flow_start_time < flow_end_time"
    flows = run_sql(data, query).fetchall()
    train_rows = {row for row in flows if (row[4] or 0) > 0 and row[1] < TEST_FROM}
    imputed_rows = collect_rows(queries.impute_flow_bytes(spark, data))
    expected = [row for row in flows if row[4] != 0 and row not in train_rows]
    assert_same_rows([row[:5] for row in imputed_rows], expected)
    assert all(0 < row[5] < math.inf for row in imputed_rows)

    def log_rate(row):
        return math.log(row[4] / (row[1] - row[0]).total_seconds())

    if has_habits:
        test_rows = [row for row in imputed_rows if (row[4] or 0) > 0]
        mean_log_rate = np.mean([log_rate(row) for row in flows if row in train_rows])
        log_rmse = root_mean_square(math.log(row[5] / row[4]) for row in test_rows)
        assert log_rmse <= 0.8 * root_mean_square(
            log_rate(row) - mean_log_rate for row in test_rows
        )


def test_injected_anomalies_rank_at_top_of_review_queue(spark, medium_data):
    """Inject synthetic bursts of roaming and night traffic for a typical user and a new user."""
    flows, positions = read_feeds(spark, medium_data)
    query = "SELECT user_id FROM positions GROUP BY ALL ORDER BY abs(count(*) - 200), 1 LIMIT 1"
    [(typical_user,)] = run_sql(medium_data, query).fetchall()
    anomalous_days = [(typical_user, 11), ("newcomer", 8), ("newcomer", 9)]
    burst_events = [
        (datetime(2025, 3, day, 1) + timedelta(minutes=minute), user)
        for user, day in anomalous_days
        for minute in range(150)
    ]
    position_rows = [
        (time, user, f"far-{time:%H%M}", time) for time, user in burst_events
    ]
    flow_rows = [(time, time, "f", user, 10**9, time) for time, user in burst_events]
    review_queue = unusual_users.rank_anomalous_days(
        flows.union(create_df(spark, flow_rows, FLOWS.delivered_schema)),
        positions.union(create_df(spark, position_rows, POSITIONS.delivered_schema)),
    ).collect()
    review_queue.sort()
    flagged = [row for row in review_queue if row.is_flagged]
    ranks = {(row.user_id, row.activity_date.day): row.review_rank for row in flagged}
    assert ranks[anomalous_days[0]] == 1
    assert all(
        ranks[user_day] <= len(review_queue) / 100 for user_day in anomalous_days[1:]
    )
    assert [row.score for row in review_queue] == sorted(
        (row.score for row in review_queue), reverse=True
    )


def test_ranks_every_user_day_in_edge_case_data(spark, odd_data):
    review_queue = sorted(
        unusual_users.rank_anomalous_days(*read_feeds(spark, odd_data)).collect()
    )
    query = """
        FROM (SELECT user_id, arrival_time::DATE FROM positions
              UNION SELECT user_id, flow_end_time::DATE FROM flows)
        WHERE user_id IS NOT NULL"""
    assert_same_rows(
        [row[1:3] for row in review_queue], run_sql(odd_data, query).fetchall()
    )
    assert [row.review_rank for row in review_queue] == list(
        range(1, len(review_queue) + 1)
    )
    assert all(0 <= row.score < math.inf for row in review_queue)


def test_days_labeled_fraud_or_fault_rank_above_normal_days(spark, medium_data):
    flows, positions, reviews = (
        spark.read.parquet(f"{medium_data}/{name}.parquet")
        for name in ("prepaid_flows", "prepaid_positions", "day_reviews")
    )
    labeled_days = unusual_users.rank_anomalous_days(flows, positions).join(
        reviews, unusual_users.USER_DAY_KEY
    )
    scores = collect_rows(labeled_days, "verdict", "score")
    anomalous_scores = [
        score for verdict, score in scores if verdict in ("fraud", "fault")
    ]
    normal_scores = [score for verdict, score in scores if verdict == "normal"]
    assert np.greater.outer(anomalous_scores, normal_scores).mean() >= 0.7
