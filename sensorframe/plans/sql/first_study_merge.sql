WITH seconds AS (
    SELECT prob_id, scenario, epoch(date_trunc('second', ts))::BIGINT AS second_no, count(*) AS readings,
        avg(ecg_data) AS ecg_data, avg(gsr_data) AS gsr_data
    FROM (SELECT DISTINCT * EXCLUDE (run_id) FROM ${assign_scenarios} WHERE scenario <> '0')
    GROUP BY ALL
)
SELECT prob_id, scenario, second_no - min(second_no) OVER w AS offset_s, readings, ecg_data, gsr_data,
    CASE WHEN row_number() OVER w = 1 THEN 0 ELSE ecg_data - lag(ecg_data) OVER w END AS ecg_data_diff,
    CASE WHEN row_number() OVER w = 1 THEN 0 ELSE gsr_data - lag(gsr_data) OVER w END AS gsr_data_diff
FROM seconds
WINDOW w AS (PARTITION BY prob_id, scenario ORDER BY second_no)
