WITH sliders AS (
    SELECT *, sample_id AS id, [subject_id, session_id, scenario_no] AS drive, slider_value / 1024 AS slider
    FROM feature_samples
    WHERE scenario_no IS NOT NULL AND isfinite(slider_value) AND isfinite(eda_tonic) AND isfinite(eda_phasic)
),
settled AS (SELECT * FROM ${held_labels} WHERE n > 50),
rest AS (
    SELECT subject_id, avg(eda_tonic) AS tonic_mean, stddev_pop(eda_tonic) AS tonic_std,
        avg(eda_phasic) AS phasic_mean, stddev_pop(eda_phasic) AS phasic_std
    FROM settled
    WHERE scenario_no = 0
    GROUP BY subject_id
    HAVING count(DISTINCT eda_tonic) > 1 AND count(DISTINCT eda_phasic) > 1
)
SELECT sample_id, subject_id, session_id, scenario_no, n - 51 AS step,
    CASE WHEN scenario_no IN (1, 2) THEN 'test' WHEN scenario_no IN (4, 8, 9) THEN 'eval' ELSE 'train' END AS split,
    (eda_tonic - tonic_mean) / tonic_std AS z_tonic, (eda_phasic - phasic_mean) / phasic_std AS z_phasic,
    slider, stressed
FROM settled JOIN rest USING (subject_id)
WHERE scenario_no BETWEEN 1 AND 11
