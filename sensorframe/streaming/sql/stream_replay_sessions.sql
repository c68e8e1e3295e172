SELECT session_id, floor(time_s)::BIGINT AS second_no, count(*) AS samples, min(ecg) AS min_ecg, max(ecg) AS max_ecg,
    avg(gsr) FILTER (gsr > 0) AS mean_gsr,
    last(slider_value ORDER BY sample_id) FILTER (slider_value IS NOT NULL) AS last_slider
FROM ${known_samples}
WHERE time_s IS NOT NULL
GROUP BY ALL
