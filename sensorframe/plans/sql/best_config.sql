SELECT subject_id, task, trial_id, eval_loss, config.hidden_size, config.rho, config.leakage, config.input_scaling,
    config.initializer, count(*) OVER (PARTITION BY subject_id, task) AS trials
FROM ${final_reports}
WHERE phase = 'model_selection'
QUALIFY row_number() OVER (PARTITION BY subject_id, task ORDER BY eval_loss NULLS LAST, trial_id) = 1
    AND eval_loss IS NOT NULL
