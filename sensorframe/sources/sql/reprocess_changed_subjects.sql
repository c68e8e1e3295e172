WITH early_uploads AS (SELECT * FROM landing_files WHERE uploaded_at < TIMESTAMP '2025-04-14'),
first_run AS (
    WITH landing_files AS (SELECT * FROM early_uploads)
    SELECT subject_id, sum(cleaned_rows)::BIGINT AS rows_before FROM ${cleaned_file_sizes} GROUP BY subject_id
),
second_run AS (
    SELECT subject_id, sum(cleaned_rows)::BIGINT AS rows_after, count(*) AS files_after
    FROM ${cleaned_file_sizes}
    GROUP BY subject_id
),
subjects AS (
    SELECT subject::BIGINT AS subject_id,
        CASE
            WHEN max(uploaded_at) < TIMESTAMP '2025-04-14' THEN 'kept'
            WHEN min(uploaded_at) >= TIMESTAMP '2025-04-14' THEN 'added'
            ELSE 'replaced'
        END AS action
    FROM ${template_matches}
    GROUP BY ALL
)
SELECT subject_id, action, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
    coalesce(files_after, 0) AS files_after
FROM subjects LEFT JOIN first_run USING (subject_id) LEFT JOIN second_run USING (subject_id)
