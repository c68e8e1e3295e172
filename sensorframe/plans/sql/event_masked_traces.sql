SELECT sample_id, subject_id, scenario_no, time_s, near_events,
    CASE WHEN near_events > 0 THEN slider END AS slider_in, CASE WHEN near_events = 0 THEN slider END AS slider_out,
    CASE WHEN near_events > 0 THEN ecg_raw END AS ecg_in, CASE WHEN near_events = 0 THEN ecg_raw END AS ecg_out
FROM ${complete_drives} JOIN ${near_events} USING (sample_id)
