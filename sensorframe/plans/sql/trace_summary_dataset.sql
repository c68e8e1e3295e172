SELECT prob_id, scenario_no, count(*) AS steps, split, avg(ecg_data) AS ecg_mean, avg(gsr_data_diff) AS gsr_diff_mean,
    stddev_pop(ecg_data) AS ecg_std, stddev_pop(gsr_data_diff) AS gsr_diff_std, label AS target
FROM ${training_traces} JOIN ${questionnaire_scores} USING (prob_id, scenario_no)
GROUP BY ALL
