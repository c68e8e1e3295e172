WITH settled AS (
    SELECT * FROM feature_samples
    WHERE scenario_no = 0 AND isfinite(slider_value) AND isfinite(eda_tonic) AND isfinite(eda_phasic)
    QUALIFY row_number() OVER (PARTITION BY subject_id, session_id ORDER BY sample_id) > 50
),
scales AS (
    SELECT subject_id, avg(eda_tonic) AS eda_tonic_mean, stddev_pop(eda_tonic) AS eda_tonic_std,
        avg(eda_phasic) AS eda_phasic_mean, stddev_pop(eda_phasic) AS eda_phasic_std
    FROM settled
    GROUP BY subject_id
    HAVING count(DISTINCT eda_tonic) > 1 AND count(DISTINCT eda_phasic) > 1
)
SELECT model_id, subject_id, task, coalesce(len(units), 0)::INT AS unit_count, scales.* EXCLUDE (subject_id),
    CASE
        WHEN unit_count = 0 THEN 'no_units'
        WHEN eda_tonic_std IS NULL THEN 'no_scales'
        WHEN model_id = max(model_id) FILTER (len(units) > 0) OVER (PARTITION BY subject_id, task) THEN 'published'
        ELSE 'superseded'
    END AS status
FROM model_checkpoints LEFT JOIN scales USING (subject_id)
