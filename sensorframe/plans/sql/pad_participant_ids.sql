SELECT prob_id, count(DISTINCT spelling) AS spellings, count(reading_id) AS readings, count(run_id) AS runs
FROM (SELECT * FROM ${padded_readings} UNION ALL BY NAME SELECT * FROM ${padded_runs})
WHERE prob_id IS NOT NULL
GROUP BY prob_id
