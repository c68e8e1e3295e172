SELECT subject_id, scenario_no, direction, count(*) AS samples,
    count(*) FILTER (isfinite(time_s)) AS time_count, count(*) FILTER (isfinite(slider_value)) AS slider_count,
    count(*) FILTER (isfinite(ecg_rate)) AS ecg_rate_count, count(*) FILTER (isfinite(eda_clean)) AS eda_clean_count
FROM feature_samples JOIN ${slider_directions} USING (sample_id)
WHERE scenario_no BETWEEN 1 AND 12
GROUP BY ALL
