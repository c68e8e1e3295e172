WITH marked AS (
    SELECT session_id, sample_id, eda_clean, eda_phasic AS v, row_number() OVER w AS n,
        coalesce(eda_phasic > max(eda_phasic) OVER (w ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
            AND eda_phasic >= max(eda_phasic) OVER (w ROWS BETWEEN 1 FOLLOWING AND 50 FOLLOWING), false) AS crest
    FROM feature_samples
    WHERE isfinite(eda_phasic) AND isfinite(eda_clean)
    WINDOW w AS (PARTITION BY session_id ORDER BY sample_id)
),
stretches AS (SELECT *, sum(crest::INT) OVER (PARTITION BY session_id ORDER BY n) AS crest_no FROM marked),
onsets AS (
    SELECT session_id, crest_no + 1 AS crest_no, sample_id, v, n
    FROM stretches
    WHERE NOT crest
    QUALIFY row_number() OVER (PARTITION BY session_id, stretches.crest_no ORDER BY v, n DESC) = 1
)
SELECT c.sample_id AS peak_sample_id, c.session_id, o.sample_id AS onset_sample_id, c.eda_clean AS height,
    c.v - o.v AS amplitude, (c.n - o.n) / 100 AS rise_time_s,
    min(r.sample_id) AS recovery_sample_id, min(r.n - c.n) / 100 AS recovery_time_s
FROM stretches c
JOIN onsets o USING (session_id, crest_no)
LEFT JOIN stretches r
    ON r.session_id = c.session_id AND r.crest_no = c.crest_no AND NOT r.crest AND r.v <= c.v - (c.v - o.v) / 2 + 1e-9
WHERE c.crest AND round(c.v - o.v, 6) >= 0.05
GROUP BY ALL
