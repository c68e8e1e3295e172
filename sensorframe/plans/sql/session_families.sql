SELECT session_id, family
FROM (
    SELECT session_id, first(scenario_no ORDER BY sample_id) FILTER (scenario_no IS NOT NULL) AS scenario_no
    FROM sensor_samples
    GROUP BY session_id
) LEFT JOIN scenarios USING (scenario_no)
