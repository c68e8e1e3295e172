WITH labelled AS (
    SELECT trace_id, prob_id, pos - 1 AS pos, gsr_data,
        CASE
            WHEN pos BETWEEN 30 AND 59 THEN 'acceleration'
            WHEN event = 's6_car_false_alarm_stop' THEN 'phantom break'
            WHEN event = 's6_car_amber_signal' THEN 'traffic light break'
            WHEN event = 's6_car_deer_on_road' THEN 'road crossing'
            ELSE event
        END AS label
    FROM ${numbered_traces}
    WHERE scenario_no = 6 AND pos > 0
),
changes AS (
    SELECT *, pos = 0 OR label IS DISTINCT FROM lag(label) OVER (PARTITION BY prob_id ORDER BY pos) AS begins
    FROM labelled
)
SELECT trace_id, prob_id, pos, label, count(*) FILTER (begins) OVER (PARTITION BY prob_id ORDER BY pos) AS episode_no,
    gsr_data
FROM changes
