WITH drives AS ${complete_drives},
quartiles AS (
    SELECT subject_id, scenario_no, quantile_cont(slider, 0.25) AS q1, quantile_cont(slider, 0.5) AS median,
        quantile_cont(slider, 0.75) AS q3
    FROM drives
    GROUP BY ALL
)
SELECT subject_id, scenario_no, count(*) AS samples, min(slider) AS lowest, q1, median, q3, max(slider) AS highest,
    min(slider) FILTER (inside) AS whisker_low, max(slider) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, slider BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM drives JOIN quartiles USING (subject_id, scenario_no)
)
GROUP BY ALL
