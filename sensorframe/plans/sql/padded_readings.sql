SELECT reading_id, prob_id AS spelling,
    regexp_extract(prob_id, '^[+-]?') || repeat('0', 4 - length(prob_id)) || regexp_replace(prob_id, '^[+-]', '')
        AS prob_id,
    CASE WHEN isfinite(ecg_data) THEN ecg_data END AS ecg_data,
    CASE WHEN isfinite(gsr_data) THEN gsr_data END AS gsr_data
FROM wearable_signals
