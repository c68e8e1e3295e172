WITH RECURSIVE numbered AS (
    SELECT trial_id, report_id, iteration, eval_loss,
        row_number() OVER (PARTITION BY trial_id ORDER BY iteration, report_id) AS n,
        count(*) OVER (PARTITION BY trial_id) AS reports
    FROM ${distinct_reports}
),
walk AS (
    SELECT DISTINCT trial_id, 0::BIGINT AS n, NULL::DOUBLE AS best, 0 AS waited FROM numbered
    UNION ALL
    SELECT r.trial_id, r.n, least(best, eval_loss),
        CASE WHEN eval_loss < coalesce(best, 'inf') THEN 0 ELSE waited + 1 END
    FROM walk w JOIN numbered r ON r.trial_id = w.trial_id AND r.n = w.n + 1
    WHERE waited < 10
)
SELECT trial_id, CASE WHEN waited = 10 THEN report_id END AS stop_report_id,
    CASE WHEN waited = 10 THEN iteration END AS stop_iteration, best AS best_eval_loss, reports,
    reports - n AS saved_reports
FROM walk JOIN numbered USING (trial_id, n)
QUALIFY n = max(n) OVER (PARTITION BY trial_id)
