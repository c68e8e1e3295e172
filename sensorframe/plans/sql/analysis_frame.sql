SELECT sample_id, subject_id, session_id, scenario_no, mode_name, phase, time_s, slider, direction,
    (near_events > 0)::INT AS near_event
FROM ${complete_drives} JOIN ${slider_directions} USING (sample_id) JOIN ${near_events} USING (sample_id)
