WITH drives AS ${complete_drives},
spans AS (
    SELECT subject_id, scenario_no, stddev_samp(slider) / 2 AS bandwidth,
        min(slider) - 2 * bandwidth AS x_first, max(slider) + 2 * bandwidth AS x_last
    FROM drives
    GROUP BY subject_id, scenario_no
    HAVING min(slider) < max(slider)
),
grid AS (
    SELECT *, x_first + (x_last - x_first) * grid_no / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS grid_no FROM spans)
),
densities AS (
    SELECT subject_id, scenario_no, grid_no, x,
        avg(exp(-pow((x - slider) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM drives JOIN grid USING (subject_id, scenario_no)
    GROUP BY ALL
)
SELECT *, density / max(density) OVER (PARTITION BY subject_id, scenario_no) AS width FROM densities
