SELECT sample_id, session_id,
    CASE WHEN row_number() OVER w = 1 THEN 0 ELSE ecg_raw - lag(ecg_raw) OVER w END AS ecg_raw_diff,
    CASE WHEN row_number() OVER w = 1 THEN 0 ELSE ecg_clean - lag(ecg_clean) OVER w END AS ecg_clean_diff,
    CASE WHEN row_number() OVER w = 1 THEN 0 ELSE eda_clean - lag(eda_clean) OVER w END AS eda_clean_diff
FROM (
    SELECT sample_id, session_id,
        CASE WHEN isfinite(ecg_raw) THEN ecg_raw END AS ecg_raw,
        CASE WHEN isfinite(ecg_clean) THEN ecg_clean END AS ecg_clean,
        CASE WHEN isfinite(eda_clean) THEN eda_clean END AS eda_clean
    FROM feature_samples
)
WINDOW w AS (PARTITION BY session_id ORDER BY sample_id)
