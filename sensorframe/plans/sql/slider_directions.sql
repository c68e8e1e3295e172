SELECT sample_id,
    CASE WHEN NOT isfinite(change) THEN 0 WHEN change > 0.005 THEN 1 WHEN change < -0.005 THEN -1 ELSE 0 END
        AS direction
FROM (
    SELECT sample_id, slider_value / 1024 - lag(slider_value / 1024, 10) OVER drive AS change
    FROM feature_samples
    WINDOW drive AS (PARTITION BY subject_id, session_id, scenario_no ORDER BY sample_id)
)
