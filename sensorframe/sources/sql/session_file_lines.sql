-- The newest upload of every session path with its lines, its header line and that line's names.
WITH newest AS (
    SELECT file_id, path, subject::BIGINT AS subject_id, family
    FROM ${template_matches}
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC, scenario_no) = 1
),
split AS (
    SELECT newest.*, ['Time', 'ECG', 'GSR', 'Slider_value', 'ScenarioID', 'Maneuvre_ID', 'Subject_ID'] AS wanted,
        [[trim(cell, ' ') FOR cell IN string_split(line, ',')]
            FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM newest JOIN landing_files USING (file_id)
)
SELECT *, CASE WHEN list_has_all(lines[2], wanted) THEN 2 WHEN list_has_all(lines[1], wanted) THEN 1 END AS layout,
    lines[layout] AS names
FROM split
