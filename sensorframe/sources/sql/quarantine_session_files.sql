WITH cells AS (
    SELECT file_id, unnest([time_s, ecg, gsr, slider_value, scenario_no, mode_no, logged_subject]) AS cell,
        unnest([false, false, false, false, true, true, true]) AS is_code
    FROM ${session_file_cells}
),
bad AS (
    SELECT file_id FROM cells
    WHERE NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        OR is_code AND cell IS NOT NULL AND (try_cast(cell AS BIGINT) IS NULL OR try_cast(cell AS DOUBLE) % 1 <> 0)
)
SELECT file_id, path,
    CASE
        WHEN layout IS NULL THEN 'no_header'
        WHEN len(lines) <= layout + 1 THEN 'no_data'
        WHEN file_id IN (SELECT file_id FROM bad) THEN 'bad_cell'
        ELSE 'ok'
    END AS status,
    layout, CASE WHEN layout IS NOT NULL THEN greatest(len(lines) - layout - 1, 0) END AS data_lines
FROM ${session_file_lines}
