WITH expected AS (
    SELECT root, subject, s.scenario_no, s.family, root || replace(s.path_template, 'XX', subject) AS expected_path
    FROM (
        SELECT root, subject, unnest((SELECT list(scenarios) FROM scenarios)) AS s
        FROM (SELECT DISTINCT root, subject FROM ${template_matches})
    )
)
SELECT root, subject, scenario_no, family, expected_path, count(file_id) AS uploads, count(file_id) = 0 AS missing,
    first(file_id ORDER BY uploaded_at DESC, file_id DESC) AS latest_file_id
FROM expected LEFT JOIN landing_files ON path = expected_path
GROUP BY ALL
