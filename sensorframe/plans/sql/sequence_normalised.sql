WITH settled AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, session_id, scenario_no ORDER BY sample_id) - 51 AS step
    FROM feature_samples
    WHERE scenario_no BETWEEN 1 AND 11 AND isfinite(slider_value) AND isfinite(eda_tonic) AND isfinite(eda_phasic)
    QUALIFY step >= 0
)
SELECT sample_id, subject_id, session_id, scenario_no, step,
    CASE WHEN min(eda_tonic) OVER w < max(eda_tonic) OVER w
        THEN (eda_tonic - avg(eda_tonic) OVER w) / stddev_pop(eda_tonic) OVER w END AS z_tonic,
    CASE WHEN min(eda_phasic) OVER w < max(eda_phasic) OVER w
        THEN (eda_phasic - avg(eda_phasic) OVER w) / stddev_pop(eda_phasic) OVER w END AS z_phasic,
    slider_value / 1024 AS slider
FROM settled
WINDOW w AS (PARTITION BY subject_id, session_id, scenario_no)
