WITH timed AS (SELECT * FROM ${known_samples} WHERE tick IS NOT NULL),
grid AS (SELECT session_id, unnest(generate_series(min(tick), max(tick))) AS tick FROM timed GROUP BY session_id)
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY tick, sample_id) - 1 AS pos, tick,
    tick / 100 AS grid_time_s, sample_id IS NULL AS inserted, sample_id, ecg, gsr, slider_value
FROM grid LEFT JOIN timed USING (session_id, tick)
