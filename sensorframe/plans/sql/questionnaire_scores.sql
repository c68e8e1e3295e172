SELECT prob_id, scenario_no, answer, answer / 5 AS score, CAST(answer / 5 AS INT) AS label, forms
FROM (
    SELECT prob_id, forms, unnest(range(1, 7)) AS scenario_no,
        unnest([s1m1q8, s2m1q8, s3m1q8, s4m1q8, s5m1q8, s6m1q8]) AS answer
    FROM (
        SELECT *, count(*) OVER (PARTITION BY prob_id) AS forms
        FROM questionnaires
        WHERE prob_id IS NOT NULL
        QUALIFY response_id = min(response_id) OVER (PARTITION BY prob_id)
    )
)
