SELECT trial_id, report_id, iteration, eval_loss, test_loss, count(*) OVER (PARTITION BY trial_id) - 1 AS discarded
FROM ${distinct_reports}
QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY eval_loss NULLS LAST, iteration, report_id) = 1
    AND eval_loss IS NOT NULL
