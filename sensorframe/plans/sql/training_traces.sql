SELECT *, pos - 10 AS step, (event IS DISTINCT FROM 'normal')::INT AS in_event
FROM ${numbered_traces}
WHERE scenario_no BETWEEN 1 AND 6 AND pos >= 10 AND prob_id IN (SELECT prob_id FROM questionnaires)
