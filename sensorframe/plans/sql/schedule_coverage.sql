WITH inside AS (
    SELECT f.session_id, entry_no, event, sample_id, tick, min(entry_no) OVER (PARTITION BY sample_id) AS winner
    FROM ${session_families} f
    JOIN event_schedule e USING (family)
    LEFT JOIN ${known_samples} s ON s.session_id = f.session_id AND lo_s <= time_s AND time_s < hi_s
)
SELECT session_id, entry_no, event, count(sample_id) AS samples,
    count(sample_id) FILTER (winner = entry_no) AS won_samples, count(DISTINCT tick) AS ticks
FROM inside
GROUP BY session_id, entry_no, event
