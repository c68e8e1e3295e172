-- How many rows cleaning makes of each file: its distinct timed lines, and one for every missing tick.
SELECT subject_id, file_id, count(*) + max(tick) - min(tick) + 1 - count(DISTINCT tick) AS cleaned_rows
FROM (
    SELECT DISTINCT subject_id, file_id, time_s, CAST(time_s * 100 AS BIGINT) AS tick,
        CASE WHEN isfinite(ecg) THEN ecg END, CASE WHEN isfinite(gsr) THEN gsr END,
        CASE WHEN isfinite(slider_value) THEN slider_value END, scenario_no, mode_no, logged_subject
    FROM ${ingest_uploads}
    WHERE isfinite(time_s)
)
GROUP BY subject_id, file_id
