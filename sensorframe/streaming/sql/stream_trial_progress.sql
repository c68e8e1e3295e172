SELECT subject_id, task, phase, count(*) AS reports, count(DISTINCT trial_id) AS trials,
    count(*) FILTER (eval_loss IS NULL) AS failed_reports, min(eval_loss) AS best_eval_loss,
    first(trial_id ORDER BY eval_loss, report_id) FILTER (eval_loss IS NOT NULL) AS best_trial_id,
    first(iteration ORDER BY eval_loss, report_id) FILTER (eval_loss IS NOT NULL) AS best_iteration,
    max(reported_at) AS last_reported_at
FROM ${distinct_reports}
GROUP BY ALL
