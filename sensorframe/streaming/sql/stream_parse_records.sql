WITH messages AS (
    SELECT DISTINCT record_id, session_id,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS message
    FROM live_records
),
texts AS (
    SELECT *, json_extract_string(message, ['$.timestamp', '$.sensor_hr', '$.sensor_gsr', '$.sensor_value',
        '$.Time', '$.ECG', '$.GSR', '$.Slider_value']) AS cells
    FROM messages
),
numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END FOR cell IN cells] AS v
    FROM texts
)
SELECT record_id, session_id,
    CASE WHEN message IS NULL THEN 'malformed' WHEN coalesce(v[1], v[5]) IS NULL THEN 'no_time' ELSE 'ok' END AS status,
    coalesce(v[1], v[5]) AS time_s, coalesce(v[2], v[6]) AS ecg, coalesce(v[3], v[7]) AS gsr,
    coalesce(v[4], v[8]) AS slider_value,
    0 AS error_count, 0::BIGINT AS scenario_no, 0::BIGINT AS mode_no, 0::BIGINT AS subject_id
FROM numbers
