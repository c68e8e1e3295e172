WITH sliders AS (
    SELECT sample_id AS id, session_id, [subject_id, session_id, scenario_no] AS drive, slider_value / 1024 AS slider
    FROM feature_samples
    WHERE scenario_no IS NOT NULL AND isfinite(slider_value)
)
SELECT id AS sample_id, session_id, trend, stressed FROM ${held_labels}
