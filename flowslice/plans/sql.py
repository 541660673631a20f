"""DuckDB SQL reference implementations of this package's queries.

The statements are written for clarity, not speed, and the tests compare the Spark results
against them. They read views named after the input tables. `COMMON_CTES` depends on two relations,
``p`` for positions and ``f`` for flows, so other packages can reuse it with different inputs.
"""

POSITION_WINDOW = "PARTITION BY user_id ORDER BY arrival_time, cell_id NULLS FIRST"
FLOW_FIELDS = "flow_start_time, flow_end_time, flow_id, user_id, bytes"

COMMON_CTES = f"""
numbered AS (
    SELECT *, row_number() OVER ({POSITION_WINDOW}) AS stay_no FROM p WHERE user_id IS NOT NULL
),
stays AS (
    SELECT user_id, stay_no, cell_id, arrival_time,
           lead(arrival_time) OVER (PARTITION BY user_id ORDER BY stay_no) AS departure_time
    FROM numbered
),
flow_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS flow_no,
           date_diff('millisecond', flow_start_time, flow_end_time) AS flow_ms
    FROM f
),
matched AS (
    SELECT flow_rows.*, stay_no AS newest_no, arrival_time AS newest_arrival, cell_id AS newest_cell
    FROM flow_rows
    ASOF JOIN (FROM stays WHERE departure_time IS DISTINCT FROM arrival_time) AS s
      ON s.user_id = flow_rows.user_id AND s.arrival_time <= flow_end_time
),
sub_flows AS (
    SELECT flow_no, user_id, flow_id, flow_start_time, flow_end_time, bytes AS flow_bytes, flow_ms,
           newest_no - stay_no AS history_rank, newest_arrival - arrival_time AS history_age,
           flow_id || '-' || history_rank AS sub_flow_id, cell_id,
           greatest(arrival_time, flow_start_time) AS sub_flow_start_time,
           least(departure_time, flow_end_time) AS sub_flow_end_time
    FROM matched JOIN stays USING (user_id)
    WHERE arrival_time < flow_end_time AND coalesce(departure_time, 'infinity') > flow_start_time
      AND sub_flow_start_time < sub_flow_end_time
),
slices AS (
    SELECT *,
           date_diff('minute', first_bucket, bucket_start) // 30 AS bucket_index,
           greatest(bucket_start, sub_flow_start_time) AS interval_start_time,
           least(bucket_start + INTERVAL 30 MINUTE, sub_flow_end_time) AS interval_end_time,
           date_diff('millisecond', interval_start_time, interval_end_time) AS interval_ms,
           round(flow_bytes::DOUBLE * interval_ms / flow_ms)::BIGINT AS interval_bytes
    FROM (
        SELECT *, time_bucket(INTERVAL 30 MINUTE, sub_flow_start_time) AS first_bucket,
               unnest(range(first_bucket, sub_flow_end_time, INTERVAL 30 MINUTE)) AS bucket_start
        FROM sub_flows
    )
),
bounded_sub_flows AS (FROM sub_flows WHERE history_rank < 20 AND history_age <= INTERVAL 24 HOUR),
bounded_slices AS (
    FROM slices WHERE history_rank < 20 AND history_age <= INTERVAL 24 HOUR AND bucket_index < 8
)
"""

WITH_ALL_ROWS = f"WITH p AS (FROM positions), f AS (FROM flows), {COMMON_CTES}"

ON_TIME_CTES = """
p AS (FROM positions WHERE received_time <= arrival_time + INTERVAL 2 HOUR),
f AS (FROM flows WHERE received_time <= flow_end_time + INTERVAL 2 HOUR)
"""
WITH_ON_TIME_ROWS = f"WITH {ON_TIME_CTES}, {COMMON_CTES}"

SELECT_SLICES = """
SELECT flow_end_time AS rowtime, flow_id, flow_start_time, flow_end_time, flow_bytes, user_id,
       cell_id, sub_flow_id || '-' || bucket_index AS flow_interval,
       interval_start_time, interval_end_time, interval_bytes,
       sum(interval_bytes) OVER (
           PARTITION BY user_id, flow_id, flow_end_time
           ORDER BY interval_start_time, flow_start_time, flow_bytes NULLS FIRST
           ROWS UNBOUNDED PRECEDING
       )::BIGINT AS cumulative_bytes
"""

SELECT_SLICES_AS_DELIVERED = """
visible AS (
    SELECT flow_rows.*, cell_id, arrival_time, row_number() OVER w - 1 AS history_rank,
           first(arrival_time) OVER w AS newest_arrival,
           greatest(arrival_time, flow_start_time) AS since,
           lag(arrival_time, 1, flow_end_time) OVER w AS until
    FROM flow_rows JOIN p USING (user_id)
    WHERE arrival_time <= flow_end_time AND p.received_time <= flow_rows.received_time
    WINDOW w AS (PARTITION BY flow_no ORDER BY arrival_time DESC, cell_id DESC NULLS LAST)
    QUALIFY history_rank < 20 AND arrival_time >= newest_arrival - INTERVAL 24 HOUR
),
pieces AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, since) + INTERVAL 30 MINUTE * bucket_index AS bucket,
           greatest(since, bucket) AS interval_start_time,
           least(until, bucket + INTERVAL 30 MINUTE) AS interval_end_time,
           round(bytes::DOUBLE * date_diff('millisecond', interval_start_time, interval_end_time)
                 / flow_ms)::BIGINT AS interval_bytes
    FROM (SELECT *, unnest(range(8)) AS bucket_index FROM visible)
    WHERE interval_start_time < interval_end_time
)
SELECT flow_end_time AS rowtime, flow_id, flow_start_time, flow_end_time, bytes AS flow_bytes,
       user_id, cell_id, flow_id || '-' || history_rank || '-' || bucket_index AS flow_interval,
       interval_start_time, interval_end_time, interval_bytes,
       sum(interval_bytes) OVER (PARTITION BY flow_no ORDER BY interval_start_time)::BIGINT
           AS cumulative_bytes,
       received_time
FROM pieces
"""

SELECT_SUB_FLOWS = """
SELECT user_id, flow_id, flow_start_time, flow_end_time, flow_bytes, flow_ms, sub_flow_id, cell_id,
       sub_flow_start_time, sub_flow_end_time
"""

SELECT_MATCHES = f"""
SELECT {FLOW_FIELDS}, newest_cell AS cell_id, newest_arrival AS arrival_time,
       date_diff('millisecond', newest_arrival, flow_end_time) AS age_ms
FROM matched
"""

_HISTORY_LAG_COLUMNS = ", ".join(
    f"CASE WHEN lag(arrival_time, {rank}) OVER w >= arrival_time - INTERVAL 24 HOUR "
    f"THEN lag({source}, {rank}) OVER w END AS {prefix}_{rank:02d}"
    for prefix, source in (("cell", "cell_id"), ("artm", "arrival_time"))
    for rank in range(20)
)
SELECT_HISTORY = f"""
SELECT user_id, {_HISTORY_LAG_COLUMNS} FROM stays WINDOW w AS (PARTITION BY user_id ORDER BY stay_no)
"""

SLICES = f"{WITH_ALL_ROWS} {SELECT_SLICES} FROM slices"
BOUNDED_SLICES = f"{WITH_ALL_ROWS} {SELECT_SLICES} FROM bounded_slices"
SUB_FLOWS = f"{WITH_ALL_ROWS} {SELECT_SUB_FLOWS} FROM sub_flows"
POSITION_AT_FLOW_END = f"{WITH_ALL_ROWS} {SELECT_MATCHES}"
POSITION_HISTORY = f"{WITH_ALL_ROWS} {SELECT_HISTORY}"

FLOW_ENDPOINTS = """
WITH winners AS (
    SELECT user_id, arrival_time, max(cell_id) AS cell_id FROM positions GROUP BY ALL
),
looked_up AS (
    SELECT f.* EXCLUDE (received_time),
           CASE WHEN a.arrival_time >= flow_start_time - INTERVAL 24 HOUR THEN a END AS at_start,
           CASE WHEN b.arrival_time >= flow_end_time - INTERVAL 24 HOUR THEN b END AS at_end
    FROM flows f
    ASOF LEFT JOIN winners a ON a.user_id = f.user_id AND a.arrival_time <= flow_start_time
    ASOF LEFT JOIN winners b ON b.user_id = f.user_id AND b.arrival_time <= flow_end_time
)
SELECT * EXCLUDE (at_start, at_end),
       at_start.cell_id AS start_cell_id, at_start.arrival_time AS start_arrival_time,
       at_end.cell_id AS end_cell_id, at_end.arrival_time AS end_arrival_time
FROM looked_up
"""

FLOWS_ON_GRID = """
SELECT flow_id, user_id, flow_end_time, bucket_start,
       (date_diff('minute', first_bucket, bucket_start) // 30)::INT AS bucket_index,
       greatest(bucket_start, flow_start_time) AS interval_start_time,
       least(bucket_start + INTERVAL 30 MINUTE, flow_end_time) AS interval_end_time,
       round(bytes::DOUBLE * date_diff('millisecond', interval_start_time, interval_end_time)
             / date_diff('millisecond', flow_start_time, flow_end_time))::BIGINT AS interval_bytes
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, flow_start_time) AS first_bucket,
           unnest(range(first_bucket, flow_end_time, INTERVAL 30 MINUTE)) AS bucket_start
    FROM flows WHERE flow_start_time < flow_end_time
)
"""

EXACT_SLICES = f"""{WITH_ALL_ROWS},
elapsed AS (
    SELECT *, abs(flow_bytes::HUGEINT) AS amount,
           date_diff('millisecond', flow_start_time, interval_start_time) AS from_ms
    FROM slices
)
SELECT user_id, flow_id, flow_start_time, flow_end_time, flow_bytes, cell_id,
       interval_start_time, interval_end_time,
       (sign(flow_bytes) * ((2 * amount * (from_ms + interval_ms) + flow_ms) // (2 * flow_ms)
                            - (2 * amount * from_ms + flow_ms) // (2 * flow_ms)))::BIGINT
           AS interval_bytes
FROM elapsed
"""

HISTORY_AT_FLOW_END = f"""{WITH_ALL_ROWS}
SELECT m.user_id, flow_id, flow_end_time, history_rank::INT AS history_rank, cell_id,
       arrival_time AS cell_arrival_time,
       if(history_rank = 0, flow_end_time, departure_time) AS cell_departure_time
FROM (SELECT *, unnest(range(20)) AS history_rank FROM matched) m
JOIN stays s ON s.user_id = m.user_id AND stay_no = newest_no - history_rank
WHERE arrival_time >= newest_arrival - INTERVAL 24 HOUR
"""

LATEST_POSITIONS = f"""{WITH_ALL_ROWS}
SELECT user_id, cell_id, arrival_time FROM stays WHERE departure_time IS NULL
"""

STAYS = f"""{WITH_ALL_ROWS}
SELECT *, date_diff('millisecond', arrival_time, departure_time) AS stay_ms FROM stays
"""

SLICE_IDS = f"""{WITH_ALL_ROWS}
SELECT user_id, flow_id, flow_end_time, sub_flow_id,
       sub_flow_id || '-' || bucket_index AS flow_interval
FROM slices
"""

SUB_FLOW_SHARES = f"""{WITH_ALL_ROWS}
SELECT user_id, flow_id, flow_end_time, cell_id, sub_flow_start_time, sub_flow_end_time,
       round(flow_bytes::DOUBLE * date_diff('millisecond', sub_flow_start_time, sub_flow_end_time)
             / flow_ms)::BIGINT AS sub_flow_bytes
FROM sub_flows
"""

FILLED_HISTORY_PLACES = f"""{WITH_ALL_ROWS}
SELECT history_rank::INT AS history_rank, count(*) AS known_positions,
       count(earlier.cell_id) AS known_cells
FROM (SELECT *, unnest(range(20)) AS history_rank FROM stays) own
JOIN stays earlier ON earlier.user_id = own.user_id AND earlier.stay_no = own.stay_no - history_rank
WHERE earlier.arrival_time >= own.arrival_time - INTERVAL 24 HOUR
GROUP BY ALL
"""

PROJECTED_FLOWS = """
SELECT 'flows' AS feed, flow_end_time AS rowtime, flow_id, flow_start_time, flow_end_time,
       bytes AS flow_bytes, user_id
FROM flows
"""

NONEMPTY_FLOWS = (
    f"SELECT {FLOW_FIELDS} FROM flows WHERE flow_start_time < flow_end_time"
)

FLOWS_CLIPPED_TO_END_DATE = """
SELECT user_id, flow_id, flow_end_time,
       greatest(flow_start_time, flow_end_time::DATE::TIMESTAMP) AS clipped_start_time,
       date_diff('millisecond', clipped_start_time, flow_end_time) AS clipped_ms
FROM flows WHERE clipped_ms > 0
"""

FLOW_DURATIONS = """
SELECT user_id, flow_id, flow_end_time,
       date_diff('millisecond', flow_start_time, flow_end_time) AS flow_ms,
       date_diff('millisecond', flow_end_time, received_time) AS delay_ms
FROM flows
"""

POSITIONS_BY_HALF_HOUR = """
SELECT arrival_time, user_id, cell_id, time_bucket(INTERVAL 30 MINUTE, arrival_time) AS bucket_start
FROM positions
"""

ATTRIBUTION_HORIZONS = """
SELECT user_id, flow_id, flow_end_time,
       time_bucket(INTERVAL 30 MINUTE, flow_start_time) + INTERVAL 4 HOUR AS attributable_until
FROM flows
"""

FLOWS_BY_BUCKET_INDEX = """
SELECT user_id, flow_id, flow_end_time, unnest(range(8))::INT AS bucket_index FROM flows
"""
