WITH assigned AS (SELECT *, date_trunc('second', ts) AS bin_start FROM ${assign_scenarios}),
bins AS (
    SELECT prob_id, unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 1 SECOND)) AS bin_start
    FROM assigned
    GROUP BY prob_id
)
SELECT prob_id, bin_start, count(reading_id) AS readings, first(scenario ORDER BY ts, reading_id, run_id) AS scenario,
    avg(ecg_data) AS ecg_data, avg(gsr_data) AS gsr_data
FROM bins LEFT JOIN assigned USING (prob_id, bin_start)
GROUP BY prob_id, bin_start
