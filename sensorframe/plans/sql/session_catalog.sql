SELECT session_id, subject_id, scenario_no, mode_no, family,
    CASE mode_no WHEN 1 THEN 'Eco' WHEN 2 THEN 'Comfort' WHEN 3 THEN 'Sport' END AS mode_name,
    family IS NOT NULL AND mode_name IS NOT NULL AS known, modes_seen, samples, first_tick, last_tick
FROM (
    SELECT session_id, first(subject_id ORDER BY sample_id) AS subject_id,
        first(scenario_no ORDER BY sample_id) FILTER (scenario_no IS NOT NULL) AS scenario_no,
        first(mode_no ORDER BY sample_id) FILTER (mode_no IS NOT NULL) AS mode_no,
        count(DISTINCT mode_no) AS modes_seen, count(*) AS samples, min(tick) AS first_tick, max(tick) AS last_tick
    FROM ${known_samples}
    GROUP BY session_id
) LEFT JOIN scenarios USING (scenario_no)
