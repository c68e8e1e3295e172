SELECT * FROM ${distinct_reports}
QUALIFY row_number() OVER (PARTITION BY subject_id, task, phase, trial_id ORDER BY iteration DESC, report_id DESC) = 1
