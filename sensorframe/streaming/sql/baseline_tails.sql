WITH kept AS (
    SELECT * FROM ${known_samples}
    WHERE time_s IS NOT NULL AND session_id IN (
        SELECT session_id FROM sensor_samples
        GROUP BY session_id
        HAVING first(scenario_no ORDER BY sample_id) FILTER (scenario_no IS NOT NULL) = 0)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY sample_id DESC) <= 3000
)
SELECT sample_id, session_id, row_number() OVER (PARTITION BY session_id ORDER BY sample_id) - 1 AS pos, tick,
    ecg, gsr, slider_value, arg_max(tick, sample_id) OVER (PARTITION BY session_id) AS last_tick
FROM kept
