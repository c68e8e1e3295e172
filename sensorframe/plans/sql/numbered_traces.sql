SELECT trace_id, prob_id, scenario_no, event,
    CASE WHEN isfinite(offset_s) THEN offset_s END AS offset_s,
    CASE WHEN isfinite(ecg_data) THEN ecg_data END AS ecg_data,
    CASE WHEN isfinite(gsr_data) THEN gsr_data END AS gsr_data,
    CASE WHEN isfinite(gsr_data_diff) THEN gsr_data_diff END AS gsr_data_diff,
    row_number() OVER (PARTITION BY prob_id, scenario_no ORDER BY trace_id) - 1 AS pos,
    count(*) OVER (PARTITION BY prob_id, scenario_no) AS trace_rows,
    CASE WHEN scenario_no <= 4 THEN 'train' WHEN scenario_no = 5 THEN 'eval' ELSE 'test' END AS split
FROM merged_traces
