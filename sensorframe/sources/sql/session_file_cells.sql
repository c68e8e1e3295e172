SELECT file_id, line_no, subject_id, family,
    nullif(nullif(cells[list_position(names, 'Time')], ''), 'NaN') AS time_s,
    nullif(nullif(cells[list_position(names, 'ECG')], ''), 'NaN') AS ecg,
    nullif(nullif(cells[list_position(names, 'GSR')], ''), 'NaN') AS gsr,
    nullif(nullif(cells[list_position(names, 'Slider_value')], ''), 'NaN') AS slider_value,
    nullif(nullif(cells[list_position(names, 'ScenarioID')], ''), 'NaN') AS scenario_no,
    nullif(nullif(cells[list_position(names, 'Maneuvre_ID')], ''), 'NaN') AS mode_no,
    nullif(nullif(cells[list_position(names, 'Subject_ID')], ''), 'NaN') AS logged_subject
FROM (
    SELECT file_id, subject_id, family, names, unnest(data) AS cells, generate_subscripts(data, 1) AS line_no
    FROM (SELECT * EXCLUDE (lines), lines[layout + 2:] AS data FROM ${session_file_lines})
)
