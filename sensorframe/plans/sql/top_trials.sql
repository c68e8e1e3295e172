SELECT subject_id, task, phase,
    row_number() OVER (PARTITION BY subject_id, task, phase ORDER BY eval_score DESC NULLS LAST, trial_id)::INT
        AS place,
    trial_id, train_score, eval_score, test_score, train_accuracy, eval_accuracy, test_accuracy
FROM ${final_reports}
QUALIFY place <= 10
