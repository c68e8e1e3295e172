WITH steps AS ${training_traces},
slots AS (
    SELECT *, unnest(range(batch_length)) AS step
    FROM (
        SELECT prob_id, scenario_no, count(*) AS steps, max(count(*)) OVER (PARTITION BY prob_id) AS batch_length
        FROM steps
        GROUP BY prob_id, scenario_no
    )
)
SELECT prob_id, scenario_no, slots.steps, batch_length,
    list(CASE WHEN trace_id IS NULL THEN [0, 0] ELSE [ecg_data, gsr_data_diff] END ORDER BY step) AS features,
    list(coalesce(in_event, 0) ORDER BY step) AS targets
FROM slots LEFT JOIN steps USING (prob_id, scenario_no, step)
GROUP BY ALL
