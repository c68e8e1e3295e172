WITH densities AS (
    SELECT subject_id, phase, grid_no,
        avg(exp(-pow((grid_no / 10 - slider) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density
    FROM (SELECT *, unnest(range(1, 10))::INT AS grid_no FROM ${raised_sliders})
    GROUP BY ALL
)
SELECT subject_id, grid_no, c.density AS collection_density, v.density AS validation_density,
    v.density - c.density AS difference
FROM densities c JOIN densities v USING (subject_id, grid_no)
WHERE c.phase = 'Collection' AND v.phase = 'Validation'
