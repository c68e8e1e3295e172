WITH panels AS (
    SELECT subject_id, slider,
        CASE scenario_no WHEN 12 THEN 'Validation' ELSE (scenario_no // 3)::VARCHAR END AS panel,
        CASE scenario_no WHEN 12 THEN 'Adaptive' ELSE mode_name END AS mode_name
    FROM ${complete_drives}
    WHERE scenario_no >= 3
    QUALIFY scenario_no < 12 OR row_number() OVER (PARTITION BY subject_id, scenario_no ORDER BY sample_id) > 500
),
sized AS (
    SELECT *, stddev_samp(slider) OVER w * pow(count(*) OVER w, -0.2) AS bandwidth
    FROM panels
    WINDOW w AS (PARTITION BY subject_id, panel, mode_name)
    QUALIFY min(slider) OVER w < max(slider) OVER w
)
SELECT subject_id, panel, mode_name, grid_no, count(*) AS samples, min(bandwidth) AS bandwidth,
    avg(exp(-pow((-0.15 + 0.02 * grid_no - slider) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
FROM (SELECT *, unnest(range(66))::INT AS grid_no FROM sized)
GROUP BY subject_id, panel, mode_name, grid_no
