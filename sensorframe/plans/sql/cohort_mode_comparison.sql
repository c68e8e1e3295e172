WITH drives AS ${complete_drives},
modes AS (
    SELECT subject_id, coalesce(mode_name, 'All') AS mode_name, avg(slider) AS mean
    FROM drives
    WHERE scenario_no < 12
    GROUP BY GROUPING SETS ((subject_id, drives.mode_name), (subject_id))
),
gaps AS (
    SELECT mode_name, mean - validation AS gap
    FROM modes
    JOIN (SELECT subject_id, avg(slider) AS validation FROM drives WHERE scenario_no = 12 GROUP BY ALL)
        USING (subject_id)
)
SELECT mode_name, count(*) AS subjects, count(*) FILTER (gap > 0) AS higher_subjects, avg(gap) AS mean_gap,
    median(gap) AS median_gap, stddev_samp(gap) AS std_gap
FROM gaps
GROUP BY mode_name
