"""Reference implementations of the reports in DuckDB SQL; see `flowslice.plans.sql`."""

from flowslice.plans.sql import (
    FLOW_FIELDS,
    WITH_ALL_ROWS,
    WITH_ON_TIME_ROWS,
    SELECT_SLICES_AS_DELIVERED,
)

MOVEMENT_CTES = """
steps AS (
    SELECT *, lag(cell_id) OVER w AS from_cell_id, lag(arrival_time) OVER w AS from_time
    FROM stays WINDOW w AS (PARTITION BY user_id ORDER BY stay_no)
),
handovers AS (
    SELECT user_id, from_cell_id, cell_id AS to_cell_id, from_time, arrival_time AS handover_time
    FROM steps WHERE from_cell_id <> cell_id
),
visits AS (
    SELECT user_id, visit_no, cell_id, min(arrival_time) AS entry_time,
           lead(entry_time) OVER (PARTITION BY user_id ORDER BY visit_no) AS exit_time,
           count(*) AS report_count
    FROM (
        SELECT *, count(*) FILTER (stay_no = 1 OR from_cell_id IS DISTINCT FROM cell_id)
                  OVER (PARTITION BY user_id ORDER BY stay_no) AS visit_no
        FROM steps
    )
    GROUP BY user_id, visit_no, cell_id
),
presence AS (
    SELECT *, date_diff('millisecond', greatest(arrival_time, bucket_start),
                        least(observed_until, bucket_start + INTERVAL 30 MINUTE)) AS ms
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 30 MINUTE, arrival_time), observed_until,
                               INTERVAL 30 MINUTE)) AS bucket_start
        FROM (
            SELECT *, coalesce(departure_time, (SELECT max(arrival_time) FROM p)) AS observed_until
            FROM stays
        )
        WHERE cell_id IS NOT NULL AND arrival_time < observed_until
    )
)
"""

WITH_MOVEMENT = f"{WITH_ALL_ROWS}, {MOVEMENT_CTES}"

WITH_TOTALS = f"""{WITH_ALL_ROWS},
totals AS (
    SELECT cell_id, bucket_start, coalesce(sum(interval_bytes), 0)::BIGINT AS total_bytes
    FROM slices WHERE cell_id IS NOT NULL GROUP BY ALL
)
"""

TRAFFIC_SERIES = f"""{WITH_TOTALS},
series AS (
    SELECT cell_id, bucket_start, coalesce(total_bytes, 0) AS total_bytes
    FROM (
        SELECT cell_id, unnest(generate_series(min(bucket_start), max(bucket_start),
                                               INTERVAL 30 MINUTE)) AS bucket_start
        FROM totals GROUP BY cell_id
    ) LEFT JOIN totals USING (cell_id, bucket_start)
)
SELECT now.*,
       sum(now.total_bytes) OVER (PARTITION BY now.cell_id ORDER BY now.bucket_start
                                  ROWS 47 PRECEDING)::BIGINT AS trailing_day_bytes,
       now.total_bytes - past.total_bytes AS week_change_bytes
FROM series now LEFT JOIN series past
  ON past.cell_id = now.cell_id AND past.bucket_start = now.bucket_start - INTERVAL 7 DAY
"""

BUSY_HOURS = f"""{WITH_TOTALS},
candidates AS (
    SELECT *, traffic_date + INTERVAL 30 MINUTE * unnest(range(47)) AS busy_start
    FROM (
        SELECT cell_id, bucket_start::DATE AS traffic_date, sum(total_bytes)::BIGINT AS day_bytes
        FROM totals GROUP BY ALL
    )
)
SELECT c.cell_id, traffic_date, busy_start,
       coalesce(a.total_bytes, 0) + coalesce(b.total_bytes, 0) AS busy_bytes, day_bytes
FROM candidates c
LEFT JOIN totals a ON a.cell_id = c.cell_id AND a.bucket_start = busy_start
LEFT JOIN totals b ON b.cell_id = c.cell_id AND b.bucket_start = busy_start + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY c.cell_id, traffic_date ORDER BY busy_bytes DESC, busy_start
) = 1
"""

TOP_CELLS = f"""{WITH_TOTALS},
ranked AS (
    SELECT bucket_start,
           row_number() OVER (PARTITION BY bucket_start ORDER BY total_bytes DESC, cell_id)::INT
               AS cell_rank,
           cell_id, total_bytes
    FROM totals
)
SELECT now.*, past.cell_rank AS previous_rank
FROM ranked now LEFT JOIN ranked past
  ON past.cell_id = now.cell_id AND past.bucket_start = now.bucket_start - INTERVAL 30 MINUTE
WHERE now.cell_rank <= 10
"""

CONGESTION_EPISODES = f"""{WITH_TOTALS},
congested AS (
    SELECT *, lag(bucket_start) OVER (PARTITION BY cell_id ORDER BY bucket_start)
              IS DISTINCT FROM bucket_start - INTERVAL 30 MINUTE AS opens
    FROM totals JOIN cells USING (cell_id)
    WHERE capacity_bytes > 0 AND total_bytes * 5 >= capacity_bytes * 4
)
SELECT cell_id, episode_start, max(bucket_start) + INTERVAL 30 MINUTE AS episode_end,
       sum(total_bytes)::BIGINT AS total_bytes, max(total_bytes / capacity_bytes) AS peak_load
FROM (
    SELECT *, max(bucket_start) FILTER (opens) OVER (PARTITION BY cell_id ORDER BY bucket_start)
              AS episode_start
    FROM congested
)
GROUP BY ALL
"""

TRAFFIC_ANOMALIES = f"""{WITH_TOTALS},
centred AS (
    SELECT *, quantile_disc(total_bytes, 0.5) OVER (PARTITION BY cell_id, bucket_start::TIME)
              AS median_bytes
    FROM totals
)
SELECT *, quantile_disc(abs(total_bytes - median_bytes), 0.5) OVER w AS spread_bytes
FROM centred WINDOW w AS (PARTITION BY cell_id, bucket_start::TIME)
QUALIFY count(*) OVER w >= 7 AND spread_bytes > 0
    AND abs(total_bytes - median_bytes) > 10 * spread_bytes
"""

NETWORK_ROLLUP = f"""{WITH_ALL_ROWS}
SELECT interval_start_time::DATE AS traffic_date,
       CASE grouping(area_id, site_id, cell_id)
           WHEN 0 THEN 'cell' WHEN 1 THEN 'site' WHEN 3 THEN 'area' ELSE 'network'
       END AS rollup_level,
       area_id, site_id, cell_id, coalesce(sum(interval_bytes), 0)::BIGINT AS total_bytes,
       count(DISTINCT user_id) AS user_count
FROM slices LEFT JOIN cells USING (cell_id)
GROUP BY traffic_date, ROLLUP (area_id, site_id, cell_id)
"""

PEAK_CONCURRENCY = f"""{WITH_ALL_ROWS},
moments AS (SELECT DISTINCT cell_id, bucket_start, interval_start_time AS peak_time FROM slices)
SELECT cell_id, peak_time::DATE AS traffic_date, count(*) AS peak_flows, peak_time
FROM moments JOIN slices USING (cell_id, bucket_start)
WHERE interval_start_time <= peak_time AND peak_time < interval_end_time
GROUP BY cell_id, peak_time
QUALIFY row_number() OVER (
    PARTITION BY cell_id, traffic_date ORDER BY peak_flows DESC, peak_time
) = 1
"""

TOP_USERS = f"""{WITH_ALL_ROWS},
per_user AS (
    SELECT cell_id, user_id, coalesce(sum(interval_bytes), 0)::BIGINT AS user_bytes
    FROM slices WHERE cell_id IS NOT NULL GROUP BY ALL
)
SELECT cell_id, row_number() OVER (w ORDER BY user_bytes DESC, user_id)::INT AS user_rank,
       user_id, user_bytes,
       if(sum(user_bytes) OVER w > 0, user_bytes / sum(user_bytes) OVER w, NULL) AS byte_share
FROM per_user WINDOW w AS (PARTITION BY cell_id) QUALIFY user_rank <= 5
"""

TRAFFIC_BY_TARIFF = f"""{WITH_ALL_ROWS},
tariff_periods AS (
    SELECT *, lead(change_time) OVER (PARTITION BY user_id ORDER BY change_time, tariff NULLS FIRST)
              AS next_change
    FROM (FROM tariff_changes UNION ALL SELECT DISTINCT TIMESTAMP '-infinity', user_id, NULL FROM f)
),
pieces AS (
    SELECT *, date_diff('millisecond', greatest(interval_start_time, change_time),
                        least(interval_end_time, next_change)) AS ms
    FROM slices JOIN tariff_periods USING (user_id) WHERE ms > 0
)
SELECT bucket_start::DATE AS traffic_date, cell_id, tariff, count(*) AS piece_count,
       sum(ms)::BIGINT AS active_ms,
       coalesce(sum(round(flow_bytes::DOUBLE * ms / flow_ms)::BIGINT), 0)::BIGINT AS total_bytes
FROM pieces GROUP BY ALL
"""

ALARM_IMPACT = f"""{WITH_ALL_ROWS},
alarms AS (SELECT DISTINCT alarm_id, cell_id, raised_time, cleared_time FROM cell_alarms),
present AS (
    SELECT alarm_id, count(DISTINCT user_id) AS users FROM alarms JOIN stays USING (cell_id)
    WHERE greatest(raised_time, arrival_time) < least(cleared_time, departure_time, 'infinity')
    GROUP BY ALL
),
active AS (
    SELECT alarm_id, count(DISTINCT user_id) AS users,
           sum(round(flow_bytes::DOUBLE * ms / flow_ms)::BIGINT) AS bytes
    FROM (
        SELECT *, date_diff('millisecond', greatest(raised_time, sub_flow_start_time),
                            least(cleared_time, sub_flow_end_time)) AS ms
        FROM alarms JOIN sub_flows USING (cell_id) WHERE ms > 0
    )
    GROUP BY ALL
)
SELECT alarm_id, cell_id, coalesce(present.users, 0) AS present_users,
       coalesce(active.users, 0) AS active_users, coalesce(bytes, 0)::BIGINT AS affected_bytes
FROM alarms LEFT JOIN present USING (alarm_id) LEFT JOIN active USING (alarm_id)
"""

RUNNING_USAGE = f"""{WITH_ALL_ROWS}
SELECT user_id, bucket_start, coalesce(sum(interval_bytes), 0)::BIGINT AS bucket_bytes,
       sum(bucket_bytes)
           OVER (PARTITION BY user_id, bucket_start::DATE ORDER BY bucket_start)::BIGINT
           AS day_bytes_so_far,
       sum(bucket_bytes) OVER (PARTITION BY user_id ORDER BY bucket_start)::BIGINT
           AS total_bytes_so_far
FROM slices GROUP BY user_id, bucket_start
"""

DAILY_USAGE = f"""{WITH_ALL_ROWS},
per_cell AS (
    SELECT user_id, bucket_start::DATE AS usage_date, cell_id,
           coalesce(sum(interval_bytes), 0) AS bytes
    FROM slices GROUP BY ALL
),
stretches AS (
    SELECT user_id, usage_date, sum(change) OVER w AS running,
           date_diff('millisecond', moment, lead(moment) OVER w) AS ms
    FROM (
        SELECT user_id, bucket_start::DATE AS usage_date,
               unnest([interval_start_time, interval_end_time]) AS moment, unnest([1, -1]) AS change
        FROM slices
    )
    WINDOW w AS (PARTITION BY user_id, usage_date ORDER BY moment)
),
online AS (
    SELECT user_id, usage_date, sum(ms)::BIGINT AS online_ms
    FROM stretches WHERE running > 0 GROUP BY ALL
)
SELECT user_id, usage_date, sum(bytes)::BIGINT AS total_bytes, online_ms,
       count(cell_id) AS cell_count,
       first(cell_id ORDER BY cell_id IS NULL, bytes DESC, cell_id) AS main_cell_id
FROM per_cell JOIN online USING (user_id, usage_date) GROUP BY ALL
"""

_WITH_VALID_FLOWS = f"""{WITH_ALL_ROWS},
usable AS (FROM flow_rows WHERE user_id IS NOT NULL AND flow_ms > 0)
"""

ACTIVITY_PERIODS = f"""{_WITH_VALID_FLOWS},
openings AS (
    SELECT DISTINCT user_id, flow_start_time AS period_start FROM usable own
    ANTI JOIN usable other ON other.user_id = own.user_id
     AND other.flow_start_time < own.flow_start_time AND other.flow_end_time >= own.flow_start_time
)
SELECT u.user_id, period_start, max(flow_end_time) AS period_end, count(*) AS flow_count,
       coalesce(sum(bytes), 0)::BIGINT AS total_bytes,
       date_diff('millisecond', lag(period_end) OVER (PARTITION BY u.user_id ORDER BY period_start),
                 period_start) AS idle_before_ms
FROM usable u ASOF JOIN openings o ON o.user_id = u.user_id AND period_start <= flow_start_time
GROUP BY u.user_id, period_start
"""

PARALLEL_FLOWS = f"""{_WITH_VALID_FLOWS}
SELECT a.user_id, a.flow_id, a.flow_start_time, a.flow_end_time, count(*) - 1 AS overlap_count,
       (sum(date_diff('millisecond', greatest(a.flow_start_time, b.flow_start_time),
                      least(a.flow_end_time, b.flow_end_time))) - a.flow_ms)::BIGINT AS overlap_ms
FROM usable a JOIN usable b ON a.user_id = b.user_id
 AND a.flow_start_time < b.flow_end_time AND b.flow_start_time < a.flow_end_time
GROUP BY a.flow_no, a.user_id, a.flow_id, a.flow_start_time, a.flow_end_time, a.flow_ms
"""

VISITS = f"{WITH_MOVEMENT} FROM visits"

OCCUPANCY = f"""{WITH_MOVEMENT}
SELECT cell_id, bucket_start, count(DISTINCT user_id) AS user_count, sum(ms)::BIGINT AS presence_ms,
       count(*) FILTER (arrival_time <= bucket_start) AS users_at_start
FROM presence GROUP BY ALL
"""

DAY_NIGHT_POPULATION = f"""{WITH_MOVEMENT},
main_cells AS (
    SELECT user_id, cell_id,
           CASE WHEN hour(bucket_start) < 6 THEN 'night'
                WHEN hour(bucket_start) BETWEEN 9 AND 16 AND isodow(bucket_start) <= 5 THEN 'day'
           END AS part
    FROM presence WHERE part IS NOT NULL GROUP BY user_id, cell_id, part
    QUALIFY row_number() OVER (PARTITION BY user_id, part ORDER BY sum(ms) DESC, cell_id) = 1
)
SELECT cell_id, count(*) FILTER (part = 'night') AS night_users,
       count(*) FILTER (part = 'day') AS day_users, count(*) - count(DISTINCT user_id) AS both_users
FROM main_cells GROUP BY ALL
"""

DWELL_PERCENTILES = f"""{WITH_MOVEMENT},
lengths AS (
    SELECT cell_id, count(*) AS n,
           list_sort(list(date_diff('millisecond', entry_time, exit_time))) AS ms
    FROM visits WHERE cell_id IS NOT NULL AND entry_time < exit_time GROUP BY ALL
)
SELECT cell_id, n AS visit_count, ms[(n * 50 + 99) // 100] AS p50_ms,
       ms[(n * 90 + 99) // 100] AS p90_ms, ms[(n * 99 + 99) // 100] AS p99_ms, ms[n] AS max_ms
FROM lengths
"""

HANDOVER_MATRIX = f"""{WITH_MOVEMENT},
marked AS (
    SELECT *, EXISTS (
        FROM f WHERE f.user_id = h.user_id
         AND flow_start_time < handover_time AND handover_time < flow_end_time
    ) AS in_flow
    FROM handovers h
)
SELECT from_cell_id, to_cell_id, count(*) AS handover_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (in_flow) AS in_flow_count,
       handover_count / sum(handover_count) OVER (PARTITION BY from_cell_id) AS exit_share
FROM marked GROUP BY from_cell_id, to_cell_id
"""

PING_PONG_HANDOVERS = f"""{WITH_MOVEMENT}
SELECT came_from AS cell_id, cell_id AS via_cell_id, count(*) AS bounce_count,
       count(DISTINCT user_id) AS user_count,
       sum(date_diff('millisecond', entry_time, exit_time))::BIGINT AS away_ms
FROM (
    SELECT *, lag(cell_id) OVER w AS came_from, lead(cell_id) OVER w AS went_to
    FROM visits WINDOW w AS (PARTITION BY user_id ORDER BY visit_no)
)
WHERE came_from = went_to AND cell_id IS NOT NULL AND exit_time <= entry_time + INTERVAL 120 SECOND
GROUP BY ALL
"""

IMPLAUSIBLE_MOVES = f"""{WITH_MOVEMENT},
places AS (FROM cells WHERE isfinite(x_km) AND isfinite(y_km)),
moves AS (
    SELECT user_id, handover_time::DATE AS move_date,
           sqrt((a.x_km - b.x_km) ** 2 + (a.y_km - b.y_km) ** 2) AS km,
           km > 5 AND km > date_diff('second', from_time, handover_time) / 12 AS implausible
    FROM handovers JOIN places a ON a.cell_id = from_cell_id JOIN places b ON b.cell_id = to_cell_id
)
SELECT user_id, move_date, count(*) AS measured_moves,
       count(*) FILTER (implausible) AS implausible_count,
       max(km) FILTER (implausible) AS longest_km
FROM moves GROUP BY ALL HAVING implausible_count > 0
"""

TRIP_MATRIX = f"""{WITH_MOVEMENT},
trips AS (
    SELECT user_id, cell_id AS origin, exit_time, lead(cell_id) OVER w AS destination,
           date_diff('millisecond', exit_time, lead(entry_time) OVER w) AS ms
    FROM visits
    WHERE cell_id IS NOT NULL AND coalesce(exit_time >= entry_time + INTERVAL 30 MINUTE, true)
    WINDOW w AS (PARTITION BY user_id ORDER BY visit_no)
)
SELECT a.area_id AS origin_area_id, b.area_id AS destination_area_id,
       hour(exit_time)::INT AS departure_hour, count(*) AS trip_count,
       count(DISTINCT user_id) AS user_count, sum(ms)::BIGINT AS travel_ms
FROM trips JOIN cells a ON a.cell_id = origin JOIN cells b ON b.cell_id = destination
WHERE origin <> destination AND a.area_id IS NOT NULL AND b.area_id IS NOT NULL
GROUP BY ALL
"""

FREQUENT_ROUTES = f"""{WITH_ALL_ROWS},
paths AS (
    FROM sub_flows WHERE cell_id IS NOT NULL
    QUALIFY lag(cell_id) OVER (PARTITION BY flow_no ORDER BY sub_flow_start_time)
            IS DISTINCT FROM cell_id
),
routes AS (
    SELECT flow_no, user_id, cell_id AS first_cell_id, lead(cell_id) OVER w AS second_cell_id,
           lead(cell_id, 2) OVER w AS third_cell_id
    FROM paths WINDOW w AS (PARTITION BY flow_no ORDER BY sub_flow_start_time)
),
counted AS (
    SELECT first_cell_id, second_cell_id, third_cell_id, count(DISTINCT flow_no) AS flow_count,
           count(DISTINCT user_id) AS user_count
    FROM routes WHERE third_cell_id IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (
    ORDER BY flow_count DESC, first_cell_id, second_cell_id, third_cell_id
)::INT AS route_rank, *
FROM counted QUALIFY route_rank <= 100
"""

ASSUMPTION_VIOLATIONS = f"""{WITH_ALL_ROWS},
seen AS (
    SELECT flow_no, bool_or(arrival_time <= flow_start_time) AS has_start,
           max(arrival_time) AS newest, count(*) FILTER (arrival_time > flow_start_time) AS moves
    FROM flow_rows JOIN stays USING (user_id) WHERE arrival_time <= flow_end_time GROUP BY ALL
),
kept AS (
    SELECT flow_no, sum(interval_ms) AS kept_ms, sum(interval_bytes) AS kept_bytes
    FROM bounded_slices GROUP BY ALL
)
SELECT {FLOW_FIELDS}, has_start IS NOT TRUE AS no_start_position,
       (newest < flow_end_time - INTERVAL 24 HOUR) IS TRUE AS stale_position,
       (moves + has_start::INT > 20) IS TRUE AS too_many_positions,
       flow_ms > 4 * 3600 * 1000 AS too_long,
       (flow_ms - coalesce(kept_ms, 0))::BIGINT AS lost_ms,
       (bytes - coalesce(kept_bytes, 0))::BIGINT AS lost_bytes
FROM flow_rows LEFT JOIN seen USING (flow_no) LEFT JOIN kept USING (flow_no)
WHERE flow_ms > 0
  AND (no_start_position OR stale_position OR too_many_positions OR too_long OR lost_ms > 0)
"""

DAILY_RECONCILIATION = f"""{WITH_ALL_ROWS},
fates AS (
    SELECT flow_end_time, coalesce(bytes, 0) AS total, coalesce(placed_bytes, 0) AS placed,
           CASE WHEN flow_ms <= 0 THEN 'no duration' WHEN placed_ms IS NULL THEN 'unlocated'
                WHEN placed_ms < flow_ms THEN 'partly' ELSE 'rounding' END AS fate
    FROM flow_rows LEFT JOIN (
        SELECT flow_no, sum(interval_ms) AS placed_ms, sum(interval_bytes) AS placed_bytes
        FROM slices GROUP BY ALL
    ) USING (flow_no)
)
SELECT flow_end_time::DATE AS end_date, sum(total)::BIGINT AS input_bytes,
       sum(placed)::BIGINT AS attributed_bytes,
       sum(if(fate = 'no duration', total - placed, 0))::BIGINT AS no_duration_bytes,
       sum(if(fate = 'unlocated', total - placed, 0))::BIGINT AS unlocated_bytes,
       sum(if(fate = 'partly', total - placed, 0))::BIGINT AS partly_located_bytes,
       sum(if(fate = 'rounding', total - placed, 0))::BIGINT AS rounding_bytes
FROM fates GROUP BY ALL
"""

LIMIT_IMPACT = f"""{WITH_ALL_ROWS},
judged AS (
    SELECT *, history_rank >= max_positions OR bucket_index >= max_buckets
              OR history_age > to_hours(history_hours) AS lost
    FROM (
        SELECT *, unnest([6, 24, 72]) AS history_hours FROM (
            SELECT *, unnest([4, 8, 16, 48]) AS max_buckets FROM (
                SELECT *, unnest([10, 20, 40, 80]) AS max_positions FROM slices
            )
        )
    )
)
SELECT max_positions, max_buckets, history_hours, count(*) FILTER (lost) AS lost_slices,
       count(DISTINCT flow_no) FILTER (lost) AS cut_flows,
       coalesce(sum(interval_bytes) FILTER (lost), 0)::BIGINT AS lost_bytes
FROM judged GROUP BY ALL
"""

IMMEDIATE_EMIT_IMPACT = f"""
WITH placements AS (
    SELECT user_id, flow_id, flow_end_time, cell_id, waited, coalesce(interval_bytes, 0) AS bytes,
           date_diff('millisecond', interval_start_time, interval_end_time) AS ms
    FROM (
        ({WITH_ON_TIME_ROWS} SELECT *, true AS waited FROM bounded_slices)
        UNION ALL BY NAME
        SELECT *, false AS waited FROM ({WITH_ON_TIME_ROWS}, {SELECT_SLICES_AS_DELIVERED})
    )
),
per_cell AS (
    SELECT user_id, flow_id, flow_end_time, cell_id, sum(if(waited, bytes, 0)) AS final_bytes,
           sum(if(waited, 0, bytes)) AS early_bytes,
           sum(if(waited, ms, 0)) <> sum(if(waited, 0, ms)) AS differs
    FROM placements GROUP BY ALL
)
SELECT flow_end_time::DATE AS end_date, sum(final_bytes)::BIGINT AS attributed_bytes,
       count(DISTINCT (user_id, flow_id, flow_end_time)) FILTER (differs) AS changed_flows,
       sum(if(differs, greatest(early_bytes - final_bytes, 0), 0))::BIGINT AS misplaced_bytes
FROM per_cell GROUP BY ALL
"""

OUT_OF_ORDER_PROFILE = """
WITH lags AS (
    SELECT feed, user_id, max(event_time) OVER (
        PARTITION BY feed ORDER BY received_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ) - event_time AS behind
    FROM (
        SELECT 'positions' AS feed, user_id, arrival_time AS event_time, received_time
        FROM positions
        UNION ALL SELECT 'flows', user_id, flow_end_time, received_time FROM flows
    )
)
SELECT feed, wait_minutes, count(*) AS row_count,
       count(*) FILTER (behind > to_minutes(wait_minutes)) AS behind_rows,
       count(DISTINCT user_id) FILTER (behind > to_minutes(wait_minutes)) AS behind_users
FROM (SELECT *, unnest([0, 5, 15, 60, 120, 360, 1440]) AS wait_minutes FROM lags) GROUP BY ALL
"""

QUALITY_REPORT = f"""
WITH findings AS (
    SELECT 'positions' AS feed, arrival_time::DATE AS event_date, [
        CASE WHEN user_id IS NULL THEN 'null_user' END,
        CASE WHEN length(user_id) > 8 OR length(cell_id) > 8 THEN 'id_too_long' END,
        CASE WHEN row_number() OVER (PARTITION BY arrival_time, user_id, cell_id) > 1
             THEN 'repeated' END,
        CASE WHEN cell_id IS NULL THEN 'null_cell'
             WHEN cell_id NOT IN (SELECT cell_id FROM cells) THEN 'unlisted_cell' END,
        CASE WHEN user_id IS NOT NULL
              AND count(DISTINCT cell_id) OVER (PARTITION BY arrival_time, user_id) > 1
             THEN 'conflicting_cell' END
    ] AS issues
    FROM positions
    UNION ALL
    SELECT 'flows', flow_end_time::DATE, [
        CASE WHEN user_id IS NULL THEN 'null_user'
             WHEN NOT EXISTS (FROM positions p WHERE p.user_id = flows.user_id)
             THEN 'unknown_user' END,
        CASE WHEN length(user_id) > 8 OR length(flow_id) > 8 THEN 'id_too_long' END,
        CASE WHEN row_number() OVER (PARTITION BY {FLOW_FIELDS}) > 1 THEN 'repeated' END,
        CASE WHEN flow_id IS NULL THEN 'null_flow_id' END,
        CASE WHEN bytes IS NULL THEN 'null_bytes' WHEN bytes < 0 THEN 'negative_bytes' END,
        CASE WHEN flow_end_time <= flow_start_time THEN 'no_duration' END
    ]
    FROM flows
)
SELECT feed, event_date, issue, count(*) AS row_count
FROM (SELECT *, unnest(issues) AS issue FROM findings) WHERE issue IS NOT NULL GROUP BY ALL
"""
