SELECT file_id, line_no, subject_id, family, try_cast(time_s AS DOUBLE) AS time_s, try_cast(ecg AS DOUBLE) AS ecg,
    try_cast(gsr AS DOUBLE) AS gsr, try_cast(slider_value AS DOUBLE) AS slider_value,
    try_cast(scenario_no AS BIGINT) AS scenario_no, try_cast(mode_no AS BIGINT) AS mode_no,
    try_cast(logged_subject AS BIGINT) AS logged_subject
FROM ${session_file_cells}
WHERE file_id IN (SELECT file_id FROM ${quarantine_session_files} WHERE status = 'ok')
