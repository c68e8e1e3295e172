SELECT
    format('SUBJ_{0}/SUBJ_{0}_{1}', subject_id, CASE family
        WHEN 'baseline' THEN 'SCEN_00_MODE_FreeDriving' WHEN '6' THEN 'SCEN_06_AI' WHEN 'X' THEN 'SCEN_X'
        ELSE 'ALL_SCENARIOS' END) AS target,
    subject_id, count(DISTINCT session_id) AS sessions, count(*) AS samples,
    count(*) FILTER (stress_event <> 'normal') AS event_samples,
    count(*) FILTER (stress_event IS NULL) AS unlabelled_samples
FROM sensor_samples JOIN ${label_stress_events} USING (sample_id, session_id)
WHERE family IS NOT NULL
GROUP BY ALL
