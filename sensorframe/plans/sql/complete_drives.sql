-- The rows of scenarios 1 to 12 that lack no value.
SELECT *, slider_value / 1024 AS slider,
    CASE mode_no WHEN 1 THEN 'Eco' WHEN 2 THEN 'Comfort' ELSE 'Sport' END AS mode_name,
    CASE scenario_no WHEN 12 THEN 'Validation' ELSE 'Collection' END AS phase
FROM feature_samples
WHERE scenario_no BETWEEN 1 AND 12 AND mode_no IS NOT NULL AND isfinite(time_s) AND isfinite(slider_value)
    AND isfinite(ecg_raw) AND isfinite(ecg_clean) AND isfinite(ecg_rate)
    AND isfinite(eda_clean) AND isfinite(eda_tonic) AND isfinite(eda_phasic)
