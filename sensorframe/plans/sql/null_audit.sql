WITH cells AS (
    SELECT subject_id, session_id,
        unnest(['time_s', 'ecg', 'gsr', 'slider_value', 'error_count', 'scenario_no', 'mode_no']) AS column_name,
        unnest([time_s IS NULL, ecg IS NULL, gsr IS NULL OR gsr <= 0, slider_value IS NULL, error_count IS NULL,
            scenario_no IS NULL, mode_no IS NULL]) AS is_missing
    FROM ${known_samples}
)
SELECT subject_id, column_name, count(*) AS samples, count(*) FILTER (is_missing) AS missing,
    missing / samples AS missing_share,
    count(DISTINCT session_id) - count(DISTINCT session_id) FILTER (NOT is_missing) AS empty_sessions
FROM cells
GROUP BY subject_id, column_name
