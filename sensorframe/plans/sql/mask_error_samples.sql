SELECT sample_id, session_id, faulty, new_ecg AS ecg, new_gsr AS gsr, slider_value,
    (ecg IS NOT NULL AND new_ecg IS NULL)::INT + (gsr IS NOT NULL AND new_gsr IS NULL)::INT AS masked_values
FROM (
    SELECT *, error_count IS DISTINCT FROM 0 AS faulty,
        CASE WHEN error_count = 0 THEN ecg END AS new_ecg,
        CASE WHEN error_count = 0 AND gsr > 0 THEN gsr END AS new_gsr
    FROM ${known_samples}
)
