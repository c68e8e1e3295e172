SELECT subject_id, phase, CASE direction WHEN 1 THEN 'Up' ELSE 'Down' END AS movement, count(*) AS samples,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY subject_id, phase) AS share_pct
FROM ${complete_drives} JOIN ${slider_directions} USING (sample_id)
WHERE direction <> 0
GROUP BY subject_id, phase, direction
