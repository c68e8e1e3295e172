WITH traces AS (SELECT *, max(trace_rows) OVER (PARTITION BY prob_id) AS longest FROM ${numbered_traces})
SELECT prob_id, scenario_no, pos, false AS padded, offset_s, gsr_data FROM traces
UNION ALL
SELECT prob_id, scenario_no, unnest(range(trace_rows, longest)), true, offset_s, 0
FROM traces WHERE pos = trace_rows - 1
