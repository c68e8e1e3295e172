-- The imputed codes and signals of the enclosing statement's `numbered` rows.
SELECT session_id, pos,
    coalesce(last_value(subject_id IGNORE NULLS) OVER up, last_value(subject_id IGNORE NULLS) OVER down) AS subject_id,
    coalesce(last_value(scenario_no IGNORE NULLS) OVER up, last_value(scenario_no IGNORE NULLS) OVER down)
        AS scenario_no,
    coalesce(last_value(mode_no IGNORE NULLS) OVER up, last_value(mode_no IGNORE NULLS) OVER down) AS mode_no,
    coalesce(ecg, ecg_0 + (ecg_1 - ecg_0) * (pos - ecg_at_0) / (ecg_at_1 - ecg_at_0),
        ecg_0, ecg_1) AS ecg,
    coalesce(gsr, gsr_0 + (gsr_1 - gsr_0) * (pos - gsr_at_0) / (gsr_at_1 - gsr_at_0),
        gsr_0, gsr_1) AS gsr,
    coalesce(slider_value, slider_0 + (slider_1 - slider_0) * (pos - slider_at_0) / (slider_at_1 - slider_at_0),
        slider_0, slider_1) AS slider_value
FROM (
    SELECT *,
        last_value(ecg IGNORE NULLS) OVER up AS ecg_0,
        max(CASE WHEN ecg IS NOT NULL THEN pos END) OVER up AS ecg_at_0,
        last_value(ecg IGNORE NULLS) OVER down AS ecg_1,
        min(CASE WHEN ecg IS NOT NULL THEN pos END) OVER down AS ecg_at_1,
        last_value(gsr IGNORE NULLS) OVER up AS gsr_0,
        max(CASE WHEN gsr IS NOT NULL THEN pos END) OVER up AS gsr_at_0,
        last_value(gsr IGNORE NULLS) OVER down AS gsr_1,
        min(CASE WHEN gsr IS NOT NULL THEN pos END) OVER down AS gsr_at_1,
        last_value(slider_value IGNORE NULLS) OVER up AS slider_0,
        max(CASE WHEN slider_value IS NOT NULL THEN pos END) OVER up AS slider_at_0,
        last_value(slider_value IGNORE NULLS) OVER down AS slider_1,
        min(CASE WHEN slider_value IS NOT NULL THEN pos END) OVER down AS slider_at_1
    FROM (SELECT * REPLACE (CASE WHEN gsr > 0 THEN gsr END AS gsr) FROM numbered)
    WINDOW up AS (PARTITION BY session_id ORDER BY pos), down AS (PARTITION BY session_id ORDER BY pos DESC)
)
WINDOW up AS (PARTITION BY session_id ORDER BY pos), down AS (PARTITION BY session_id ORDER BY pos DESC)
