SELECT prob_id, offset_s,
    first(gsr_data ORDER BY trace_id) FILTER (scenario_no = 1) AS gsr_1,
    first(gsr_data ORDER BY trace_id) FILTER (scenario_no = 2) AS gsr_2,
    first(gsr_data ORDER BY trace_id) FILTER (scenario_no = 3) AS gsr_3,
    first(gsr_data ORDER BY trace_id) FILTER (scenario_no = 4) AS gsr_4,
    first(gsr_data ORDER BY trace_id) FILTER (scenario_no = 5) AS gsr_5,
    first(gsr_data ORDER BY trace_id) FILTER (scenario_no = 6) AS gsr_6
FROM merged_traces
WHERE scenario_no BETWEEN 1 AND 6 AND isfinite(offset_s) AND isfinite(gsr_data)
GROUP BY ALL
