WITH sliders AS (
    SELECT record_id AS id, session_id AS drive, slider_value / 1024 AS slider
    FROM ${stream_parse_records}
    WHERE status = 'ok' AND slider_value IS NOT NULL
)
SELECT id AS record_id, drive AS session_id, slider,
    CASE WHEN slider - lag(slider, 10) OVER w > 0.005 THEN 1 WHEN slider - lag(slider, 10) OVER w < -0.005 THEN -1
        ELSE 0 END AS direction,
    stressed
FROM ${held_labels}
WINDOW w AS (PARTITION BY drive ORDER BY id)
