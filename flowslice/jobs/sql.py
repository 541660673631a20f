"""DuckDB SQL equivalents of the batch jobs; see `flowslice.plans.sql`."""

from flowslice.plans.sql import (
    BOUNDED_SLICES,
    COMMON_CTES,
    WITH_ALL_ROWS,
    WITH_ON_TIME_ROWS,
    POSITION_WINDOW,
    SELECT_SLICES,
)

# A timestamp string is valid if it round-trips through parsing and formatting unchanged.
LINE_DEFINITIONS = """
split_lines AS (
    SELECT *, string_split(line_text, ',') AS field, file_name = 'flow.csv' AS is_flow,
           if(is_flow, field[1:2], field[1:1]) AS times, if(is_flow, field[3:4], field[2:3]) AS ids
    FROM feed_lines WHERE file_name IN ('cp.csv', 'flow.csv') AND line_no > 1 AND line_text <> ''
),
checked_lines AS MATERIALIZED (
    SELECT *, CASE
        WHEN len(field) <> if(is_flow, 5, 3) THEN 'field_count'
        WHEN list_contains(times, '') THEN 'missing_time'
        WHEN len([t FOR t IN times IF length(t) <> 19 OR starts_with(t, '0000')
                  OR try_cast(t AS TIMESTAMP)::TEXT IS DISTINCT FROM t]) > 0
            THEN 'bad_time'
        WHEN len([id FOR id IN ids IF length(id) > 8]) > 0 THEN 'id_too_long'
        WHEN field[5] <> '' AND NOT (regexp_full_match(field[5], '[+-]?[0-9]+')
                                     AND try_cast(field[5] AS BIGINT) IS NOT NULL) THEN 'bad_bytes'
    END AS reason
    FROM split_lines
),
csv_positions AS (
    SELECT folder, try_cast(field[1] AS TIMESTAMP) AS arrival_time, nullif(field[2], '') AS user_id,
           nullif(field[3], '') AS cell_id, received_time
    FROM checked_lines WHERE reason IS NULL AND NOT is_flow
),
csv_flows AS (
    SELECT folder, try_cast(field[1] AS TIMESTAMP) AS flow_start_time,
           try_cast(field[2] AS TIMESTAMP) AS flow_end_time, nullif(field[3], '') AS flow_id,
           nullif(field[4], '') AS user_id, try_cast(field[5] AS BIGINT) AS bytes, received_time
    FROM checked_lines WHERE reason IS NULL AND is_flow
)
"""

VALID_POSITIONS = (
    f"WITH {LINE_DEFINITIONS} SELECT * EXCLUDE (received_time) FROM csv_positions"
)
VALID_FLOWS = f"WITH {LINE_DEFINITIONS} SELECT * EXCLUDE (received_time) FROM csv_flows"

QUARANTINED_LINES = f"""
WITH {LINE_DEFINITIONS}
SELECT folder, file_name, line_text, reason FROM checked_lines WHERE reason IS NOT NULL
"""

SLICES_OF_CSV_FEEDS = f"""
WITH {LINE_DEFINITIONS}, p AS (FROM csv_positions), f AS (FROM csv_flows), {COMMON_CTES}
{SELECT_SLICES} FROM slices
"""

HOURLY_CSV_LINES = f"""
WITH exported AS ({BOUNDED_SLICES}),
records AS (
    SELECT date_trunc('hour', rowtime) AS file_hour, rowtime, flow_id, interval_start_time,
           [rowtime || '.0', flow_id, flow_start_time || '.0', flow_end_time || '.0',
            flow_bytes::TEXT, user_id, cell_id, flow_interval, interval_start_time || '.0',
            interval_end_time || '.0', interval_bytes::TEXT, cumulative_bytes::TEXT] AS fields
    FROM exported
    UNION ALL
    SELECT DISTINCT date_trunc('hour', rowtime), NULL, NULL, NULL,
           ['ROWTIME', 'flow_id', 'flow_start_time', 'flow_end_time', 'flow_bytes', 'user_id',
            'cell_id', 'flow_interval', 'interval_start_time', 'interval_end_time',
            'interval_bytes', 'cumulative_bytes']
    FROM exported
),
lines AS (
    SELECT *, array_to_string(
        ['''' || replace(coalesce(field, ''), '''', '''''') || '''' FOR field IN fields], ','
    ) AS line_text
    FROM records
)
SELECT file_hour, row_number() OVER (
           PARTITION BY file_hour
           ORDER BY rowtime NULLS FIRST, flow_id NULLS FIRST, interval_start_time, line_text
       ) AS line_no, line_text
FROM lines
"""

HALF_HOUR_TRAFFIC = f"""{WITH_ALL_ROWS}
SELECT cell_id, bucket_start, coalesce(sum(interval_bytes), 0)::BIGINT AS total_bytes,
       sum(interval_ms)::BIGINT AS active_ms, count(*) AS slice_count,
       count(DISTINCT user_id) AS user_count
FROM slices GROUP BY ALL
"""

HISTORY_SNAPSHOT = f"""{WITH_ALL_ROWS}
SELECT user_id, (max(stay_no) OVER w - stay_no)::INT AS history_rank, cell_id, arrival_time
FROM stays WINDOW w AS (PARTITION BY user_id)
QUALIFY history_rank < 20 AND arrival_time >= max(arrival_time) OVER w - INTERVAL 24 HOUR
"""

DAILY_SLICE_SUMMARY = f"""{WITH_ALL_ROWS}
SELECT flow_rows.flow_end_time::DATE AS end_date, count(DISTINCT flow_rows.flow_no) AS flow_count,
       count(DISTINCT slices.flow_no) AS sliced_flow_count, count(slices.flow_no) AS slice_count,
       coalesce(sum(interval_bytes), 0)::BIGINT AS attributed_bytes
FROM flow_rows LEFT JOIN slices ON slices.flow_no = flow_rows.flow_no GROUP BY ALL
"""

LATE_ROW_CHANGES = f"""
SELECT user_id, flow_id, flow_end_time, cell_id, interval_start_time, interval_end_time,
       interval_bytes, sum(copies)::BIGINT AS row_change
FROM (
    ({WITH_ALL_ROWS} SELECT *, 1 AS copies FROM slices)
    UNION ALL
    ({WITH_ON_TIME_ROWS} SELECT *, -1 FROM slices)
)
GROUP BY ALL HAVING row_change <> 0
"""

MERGED_STAYS = f"""
WITH loaded AS (
    SELECT user_id, arrival_time, cell_id,
           min(received_time) < TIMESTAMP '2025-03-13 18:00:00' AS in_first_load
    FROM positions WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, arrival_time, cell_id, lead(arrival_time) OVER w AS departure_time,
       CASE WHEN NOT in_first_load THEN 'inserted'
            WHEN lead(if(in_first_load, arrival_time, NULL) IGNORE NULLS) OVER w
                 IS DISTINCT FROM departure_time THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM loaded WINDOW w AS ({POSITION_WINDOW})
"""

CURRENT_FLOWS = """
SELECT user_id, flow_id, flow_end_time, flow_start_time, bytes, received_time,
       count(*) OVER w AS delivery_count
FROM flows WHERE user_id IS NOT NULL AND flow_id IS NOT NULL
WINDOW w AS (PARTITION BY user_id, flow_id, flow_end_time)
QUALIFY row_number() OVER (
    w ORDER BY received_time DESC, bytes DESC NULLS LAST, flow_start_time DESC
) = 1
"""
