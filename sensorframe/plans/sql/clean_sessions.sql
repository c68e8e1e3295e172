WITH kept AS (
    SELECT d.*, l.stress_event, CAST(time_s * 100 AS BIGINT) AS tick
    FROM ${dedupe_samples} d JOIN ${label_stress_events} l USING (sample_id)
    WHERE time_s IS NOT NULL
),
grid AS (SELECT session_id, unnest(generate_series(min(tick), max(tick))) AS tick FROM kept GROUP BY session_id),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY tick, sample_id) - 1 AS pos
    FROM grid LEFT JOIN kept USING (session_id, tick)
)
SELECT session_id, pos, tick, sample_id, f.subject_id, f.scenario_no, f.mode_no, stress_event,
    f.ecg, f.gsr, f.slider_value
FROM numbered JOIN ${filled_values} f USING (session_id, pos)
