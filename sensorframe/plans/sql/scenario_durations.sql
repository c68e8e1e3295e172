WITH runs AS (SELECT *, (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s FROM ${padded_runs})
SELECT a.run_id, a.prob_id, a.scenario_no, a.duration_s, count(b.run_id) AS overlapping_runs
FROM runs a
LEFT JOIN runs b ON a.prob_id = b.prob_id AND a.run_id <> b.run_id AND a.duration_s >= 0 AND b.duration_s >= 0
    AND a.start_time <= b.end_time AND b.start_time <= a.end_time
GROUP BY ALL
