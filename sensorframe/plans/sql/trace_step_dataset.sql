SELECT trace_id, prob_id, scenario_no, step, split,
    CASE WHEN min(ecg_data) OVER w < max(ecg_data) OVER w
        THEN (ecg_data - avg(ecg_data) OVER w) / stddev_samp(ecg_data) OVER w END AS z_ecg,
    CASE WHEN min(gsr_data_diff) OVER w < max(gsr_data_diff) OVER w
        THEN (gsr_data_diff - avg(gsr_data_diff) OVER w) / stddev_samp(gsr_data_diff) OVER w END AS z_gsr_diff,
    CASE WHEN step BETWEEN 20 AND 49 THEN 1 ELSE in_event END AS target
FROM ${training_traces}
WINDOW w AS (PARTITION BY prob_id, scenario_no)
