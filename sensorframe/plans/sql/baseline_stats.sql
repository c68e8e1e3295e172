WITH settled AS (
    SELECT * FROM feature_samples
    WHERE scenario_no = 0
    QUALIFY row_number() OVER (PARTITION BY subject_id, session_id ORDER BY sample_id) > 50
),
cells AS (
    SELECT subject_id, unnest(['eda_tonic', 'eda_phasic', 'eda_clean', 'ecg_clean', 'ecg_rate']) AS signal,
        unnest([eda_tonic, eda_phasic, eda_clean, ecg_clean, ecg_rate]) AS v
    FROM settled
)
SELECT subject_id, signal, count(*) FILTER (isfinite(v)) AS samples, avg(v) FILTER (isfinite(v)) AS mean,
    stddev_pop(v) FILTER (isfinite(v)) AS std
FROM cells
GROUP BY ALL
