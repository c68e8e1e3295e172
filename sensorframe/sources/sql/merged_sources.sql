-- The merged source files, without the placeholder label.
WITH files AS (
    SELECT regexp_extract(path, '^(.*)/sources/', 1) AS folder, regexp_extract(path, '(\w+)\.csv$', 1) AS kind,
        [[trim(cell, ' ') FOR cell IN string_split(line, ';')]
            FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM landing_files
    WHERE regexp_matches(path, '/sources/(conditions|signals|errors)\.csv$')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1
),
numbers AS (
    SELECT folder, kind, names,
        [CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(cell AS DOUBLE) END
            FOR cell IN cells] AS reals,
        [CASE WHEN v % 1 = 0 THEN try_cast(v AS BIGINT) END FOR v IN reals] AS wholes
    FROM (SELECT folder, kind, lines[2] AS names, unnest(lines[4:]) AS cells FROM files)
),
lines AS (
    SELECT folder, kind, reals[list_position(names, 'Time')] AS time_s,
        wholes[list_position(names, 'RepetitionID')] AS repetition_id,
        wholes[list_position(names, 'ScenarioID')] AS scenario_no, wholes[list_position(names, 'subID')] AS sub_id,
        reals[list_position(names, 'ECG')] AS ecg, reals[list_position(names, 'GSR')] AS gsr,
        wholes[list_position(names, 'ErrorCount')] AS error_count
    FROM numbers
    WHERE time_s IS NOT NULL
)
SELECT *, repetition_id IS NULL OR scenario_no IS NULL OR sub_id IS NULL OR ecg IS NULL OR gsr IS NULL
    OR error_count IS NULL AS has_null
FROM (SELECT folder, time_s, repetition_id, scenario_no, sub_id FROM lines WHERE kind = 'conditions')
FULL JOIN (SELECT folder, time_s, ecg, gsr FROM lines WHERE kind = 'signals') USING (folder, time_s)
FULL JOIN (SELECT folder, time_s, error_count FROM lines WHERE kind = 'errors') USING (folder, time_s)
