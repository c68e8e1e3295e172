SELECT sample_id, count(e.moment)::INT AS near_events
FROM feature_samples f
LEFT JOIN (SELECT scenario_no, slack_s, unnest(event_times) AS moment FROM scenarios) e
    ON e.scenario_no = f.scenario_no AND time_s - slack_s < moment AND moment < time_s + slack_s
GROUP BY sample_id
