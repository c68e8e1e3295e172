-- Every upload with each scenario whose template its path ends in.
SELECT DISTINCT file_id, path, uploaded_at, scenario_no, family, subject, path[1:length(path) - length(tail)] AS root
FROM (
    SELECT file_id, path, uploaded_at, tail, unnest(regexp_extract_all(tail, '[0-9]+')) AS subject
    FROM (SELECT *, regexp_extract(path, '[^/]*/[^/]*$') AS tail FROM landing_files)
)
JOIN scenarios ON replace(path_template, 'XX', subject) = tail
WHERE length(subject) <= 18
