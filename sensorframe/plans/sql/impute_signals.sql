WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY sample_id) AS pos FROM ${known_samples})
SELECT sample_id, session_id, f.ecg, f.gsr, f.slider_value, f.scenario_no, f.mode_no
FROM numbered JOIN ${filled_values} f USING (session_id, pos)
