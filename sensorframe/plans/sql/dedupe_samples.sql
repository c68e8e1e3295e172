SELECT min(sample_id) AS sample_id, session_id, subject_id, time_s, ecg, gsr, slider_value, scenario_no, mode_no,
    count(*) AS copies
FROM ${known_samples}
GROUP BY ALL
