WITH readings AS (SELECT * FROM ${padded_readings} JOIN ${parse_signal_timestamps} USING (reading_id)),
runs AS (SELECT * FROM ${padded_runs} WHERE scenario_no IS NOT NULL AND start_time <= end_time)
SELECT reading_id, run_id, prob_id, scenario_no::VARCHAR AS scenario, ts, ecg_data, gsr_data
FROM readings JOIN runs USING (prob_id)
WHERE ts BETWEEN start_time AND end_time
UNION ALL
SELECT reading_id, 0, prob_id, '0', ts, ecg_data, gsr_data
FROM readings JOIN (SELECT prob_id, min(start_time) AS earliest FROM runs GROUP BY prob_id) USING (prob_id)
WHERE ts < earliest
