-- The numbers of the trial summary, without their typeset form.
SELECT subject_id, task, metric, count(v) AS trials, avg(v) AS mean, stddev_samp(v) AS std
FROM (
    SELECT subject_id, task,
        unnest(['train_accuracy', 'eval_accuracy', 'test_accuracy', 'train_score', 'eval_score', 'test_score'])
            AS metric,
        unnest([100 * train_accuracy, 100 * eval_accuracy, 100 * test_accuracy, train_score, eval_score, test_score])
            AS v
    FROM ${top_trials}
    WHERE phase = 'retraining'
)
GROUP BY ALL
