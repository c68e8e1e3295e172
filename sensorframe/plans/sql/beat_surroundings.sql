-- Every R peak with the rows from 25 before it to 40 after.
WITH signal AS MATERIALIZED ${heart_signal}
SELECT r.session_id, r.sample_id AS r_sample_id, r.n, r.total, r.k, s.sample_id, s.v
FROM (SELECT *, unnest(generate_series(-25, 40)) AS k FROM signal WHERE is_peak) r
JOIN signal s ON s.session_id = r.session_id AND s.n = r.n + r.k
