SELECT * EXCLUDE (prob_id), prob_id AS spelling,
    regexp_extract(prob_id, '^[+-]?') || repeat('0', 4 - length(prob_id)) || regexp_replace(prob_id, '^[+-]', '')
        AS prob_id
FROM scenario_runs
