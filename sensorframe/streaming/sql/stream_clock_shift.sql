SELECT *, tick < max(tick) OVER (PARTITION BY session_id ORDER BY record_id) AS late
FROM (
    SELECT record_id, session_id, last_tick IS NOT NULL AS seeded, coalesce(last_tick, 0) AS shift,
        CAST(time_s * 100 AS BIGINT) + shift AS tick
    FROM ${stream_parse_records}
    LEFT JOIN (SELECT DISTINCT session_id, last_tick FROM ${baseline_tails}) USING (session_id)
    WHERE status = 'ok'
)
