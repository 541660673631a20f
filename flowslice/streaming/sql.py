"""DuckDB reference queries for the final output of the streaming jobs.

See `flowslice.plans.sql`. None of the queries depends on micro-batch boundaries.
"""

from flowslice.jobs.sql import LINE_DEFINITIONS
from flowslice.plans.sql import (
    COMMON_CTES,
    FLOW_FIELDS,
    LATEST_POSITIONS,
    ON_TIME_CTES,
    WITH_ON_TIME_ROWS,
    SELECT_HISTORY,
    SELECT_MATCHES,
    SELECT_SLICES,
    SELECT_SLICES_AS_DELIVERED,
    SELECT_SUB_FLOWS,
)
from flowslice.reports.sql import MOVEMENT_CTES

LIVE_SLICES = f"{WITH_ON_TIME_ROWS} {SELECT_SLICES} FROM bounded_slices"
LIVE_SUB_FLOWS = f"{WITH_ON_TIME_ROWS} {SELECT_SUB_FLOWS} FROM bounded_sub_flows"
LIVE_MATCHES = f"{WITH_ON_TIME_ROWS} {SELECT_MATCHES}"
LIVE_POSITION_HISTORY = f"{WITH_ON_TIME_ROWS} {SELECT_HISTORY}"

LIVE_SLICES_OF_CSV_FEEDS = f"""
WITH {LINE_DEFINITIONS}, positions AS (FROM csv_positions), flows AS (FROM csv_flows),
{ON_TIME_CTES}, {COMMON_CTES}
{SELECT_SLICES} FROM bounded_slices
"""

IMMEDIATE_SLICES = f"{WITH_ON_TIME_ROWS}, {SELECT_SLICES_AS_DELIVERED}"

LIVE_CELL_TRAFFIC = f"""{WITH_ON_TIME_ROWS}
SELECT cell_id, bucket_start, coalesce(sum(interval_bytes), 0)::BIGINT AS total_bytes,
       count(*) AS slice_count
FROM bounded_slices GROUP BY ALL
"""

ARRIVAL_COUNTS = """
SELECT feed, time_bucket(INTERVAL 30 MINUTE, event_time) AS bucket_start,
       count(*) FILTER (received_time <= event_time + INTERVAL 2 HOUR) AS on_time_rows,
       count(*) FILTER (received_time > event_time + INTERVAL 2 HOUR) AS late_rows,
       max(date_diff('millisecond', event_time, received_time)) AS max_delay_ms
FROM (
    SELECT 'positions' AS feed, arrival_time AS event_time, received_time FROM positions
    UNION ALL SELECT 'flows', flow_end_time, received_time FROM flows
)
GROUP BY ALL
"""

CELL_POPULATION = f"""
SELECT cell_id, count(*) AS user_count, min(arrival_time) AS oldest_arrival_time,
       max(arrival_time) AS newest_arrival_time
FROM ({LATEST_POSITIONS}) GROUP BY ALL
"""

UNLOCATED_FLOWS = f"""{WITH_ON_TIME_ROWS}
SELECT {FLOW_FIELDS},
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN first_arrival < flow_end_time THEN 'partly_located'
            ELSE 'no_position' END AS reason,
       if(reason = 'partly_located', epoch_ms(first_arrival - flow_start_time), flow_ms)
           AS unlocated_ms
FROM flow_rows
LEFT JOIN (SELECT user_id, min(arrival_time) AS first_arrival FROM p GROUP BY ALL) USING (user_id)
WHERE flow_ms > 0 AND (first_arrival <= flow_start_time) IS NOT TRUE
"""

DEDUPLICATED_FLOWS = f"""{WITH_ON_TIME_ROWS}
SELECT {FLOW_FIELDS}, min(received_time) AS first_received_time FROM f GROUP BY ALL
"""

USAGE_ALERTS = f"""{WITH_ON_TIME_ROWS},
running AS (
    SELECT flow_no, user_id, flow_end_time::DATE AS usage_date, flow_end_time AS alert_time,
           sum(bytes) OVER (PARTITION BY user_id, usage_date ORDER BY flow_end_time)::BIGINT
               AS used_bytes
    FROM flow_rows WHERE user_id IS NOT NULL AND bytes > 0
)
SELECT DISTINCT ON (running.user_id, usage_date)
       running.user_id, usage_date, alert_time, used_bytes, newest_cell AS cell_id
FROM running LEFT JOIN matched USING (flow_no) WHERE used_bytes >= 1000000000 ORDER BY alert_time
"""

HANDOVER_RATES = f"""{WITH_ON_TIME_ROWS}, {MOVEMENT_CTES},
in_periods AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, handover_time) - to_minutes(unnest([0, 30]))
              AS period_start
    FROM handovers
)
SELECT cell_id, period_start, count(*) FILTER (cell_id = to_cell_id) AS entry_count,
       count(*) FILTER (cell_id = from_cell_id) AS exit_count
FROM (SELECT *, unnest([from_cell_id, to_cell_id]) AS cell_id FROM in_periods) GROUP BY ALL
"""
