SELECT r_sample_id, session_id, row_number() OVER w AS beat_no,
    CASE WHEN n > 25 THEN first(sample_id ORDER BY v DESC, k) FILTER (k BETWEEN -25 AND -11) END AS p_sample_id,
    CASE WHEN n > 10 THEN first(sample_id ORDER BY v, k) FILTER (k BETWEEN -10 AND -1) END AS q_sample_id,
    CASE WHEN n + 10 <= total THEN first(sample_id ORDER BY v, k) FILTER (k BETWEEN 1 AND 10) END AS s_sample_id,
    CASE WHEN n + 40 <= total THEN first(sample_id ORDER BY v DESC, k) FILTER (k BETWEEN 11 AND 40) END AS t_sample_id,
    (n - lag(n) OVER w) / 100 AS rr_s
FROM ${beat_surroundings}
GROUP BY r_sample_id, session_id, n, total
WINDOW w AS (PARTITION BY session_id ORDER BY n)
