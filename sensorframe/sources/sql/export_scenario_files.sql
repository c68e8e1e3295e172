WITH sessions AS (
    SELECT session_id, first(scenario_no ORDER BY sample_id) FILTER (scenario_no IS NOT NULL) AS scenario,
        first(mode_no ORDER BY sample_id) FILTER (mode_no IS NOT NULL) AS mode
    FROM feature_samples
    GROUP BY session_id
)
SELECT
    format('SUBJ_{}/', subject_id) || CASE
        WHEN scenario = 0 THEN format('SUBJ_{}_SCEN_00_MODE_FreeDriving', subject_id)
        WHEN scenario = 12 THEN format('SUBJ_{}_SCEN_06_AI', subject_id)
        WHEN scenario IN (1, 2) THEN format('SCEN_X_MODE_{}', mode)
        ELSE format('SCEN_{}_MODE_{}', scenario, mode)
    END AS target,
    subject_id, count(DISTINCT session_id) AS sessions, count(*) AS samples,
    avg(slider_value) FILTER (isfinite(slider_value)) AS mean_slider,
    avg(eda_tonic) FILTER (isfinite(eda_tonic)) AS mean_tonic
FROM feature_samples JOIN sessions USING (session_id)
WHERE scenario IS NOT NULL AND mode IS NOT NULL
GROUP BY ALL
