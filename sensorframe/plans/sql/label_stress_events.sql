SELECT sample_id, session_id, f.family,
    CASE WHEN f.family <> 'baseline' THEN coalesce(arg_min(e.event, e.entry_no), 'normal') END AS stress_event
FROM ${known_samples} s
JOIN ${session_families} f USING (session_id)
LEFT JOIN event_schedule e ON e.family = f.family AND e.lo_s <= s.time_s AND s.time_s < e.hi_s
GROUP BY sample_id, session_id, f.family
