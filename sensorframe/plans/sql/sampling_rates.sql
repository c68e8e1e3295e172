SELECT session_id, count(step) AS steps, avg(step) AS mean_step_s,
    CASE WHEN abs(mean_step_s) >= 1e-9 THEN 1 / mean_step_s END AS rate_hz,
    rate_hz IS NULL OR rate_hz < 90 OR rate_hz > 110 AS off_rate
FROM (
    SELECT session_id, time_s - lag(time_s) OVER (PARTITION BY session_id ORDER BY sample_id) AS step
    FROM ${known_samples}
)
GROUP BY session_id
