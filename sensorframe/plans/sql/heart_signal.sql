-- The known values of the cleaned ECG, numbered, with their R peaks.
SELECT session_id, sample_id, ecg_clean AS v, row_number() OVER w AS n, count(*) OVER (PARTITION BY session_id)
    AS total,
    ecg_clean > 0.5
        AND coalesce(ecg_clean > max(ecg_clean) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING), true)
        AND coalesce(ecg_clean >= max(ecg_clean) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING), true) AS is_peak
FROM feature_samples
WHERE isfinite(ecg_clean)
WINDOW w AS (PARTITION BY session_id ORDER BY sample_id)
