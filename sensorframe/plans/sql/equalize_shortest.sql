SELECT trace_id, prob_id, scenario_no, pos, min(trace_rows) OVER (PARTITION BY prob_id) AS kept_rows, offset_s, gsr_data
FROM ${numbered_traces}
QUALIFY pos < kept_rows
