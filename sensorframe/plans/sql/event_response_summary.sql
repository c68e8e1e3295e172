SELECT family, stress_event, count(*) AS samples, count(DISTINCT session_id) AS sessions,
    count(DISTINCT subject_id) AS subjects, avg(gsr) AS mean_gsr, avg(abs(change)) AS mean_abs_change,
    avg(slider_value / 1024) AS mean_slider
FROM (SELECT *, gsr - lag(gsr, 1, gsr) OVER (PARTITION BY session_id ORDER BY pos) AS change FROM ${clean_sessions})
JOIN ${session_families} USING (session_id)
WHERE stress_event IS NOT NULL
GROUP BY ALL
