WITH labelled AS (
    SELECT sample_id, subject_id, s.family, ecg_rate, eda_phasic, slider,
        coalesce(arg_min(e.event, e.entry_no), 'normal') AS event
    FROM ${complete_drives} d
    JOIN scenarios s USING (scenario_no)
    LEFT JOIN event_schedule e ON e.family = s.family AND lo_s <= time_s AND time_s < hi_s
    GROUP BY ALL
),
means AS (
    SELECT subject_id, family, event, avg(ecg_rate) AS rate, avg(eda_phasic) AS phasic, avg(slider) AS slider
    FROM labelled
    GROUP BY ALL
)
SELECT family, e.event, count(*) AS subjects, avg(e.rate - n.rate) AS rate_lift,
    stddev_samp(e.rate - n.rate) AS rate_lift_std, avg(e.phasic - n.phasic) AS phasic_lift,
    avg(e.slider - n.slider) AS slider_lift
FROM means e JOIN means n USING (subject_id, family)
WHERE e.event <> 'normal' AND n.event = 'normal'
GROUP BY ALL
