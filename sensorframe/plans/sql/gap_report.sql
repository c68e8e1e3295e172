SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY tick) AS gap_no,
    tick + 1 AS first_missing_tick, next_tick - 1 AS last_missing_tick, next_tick - tick - 1 AS missing_ticks
FROM (
    SELECT *, lead(tick) OVER (PARTITION BY session_id ORDER BY tick) AS next_tick
    FROM (SELECT DISTINCT session_id, tick FROM ${known_samples} WHERE tick IS NOT NULL)
)
WHERE next_tick - tick > 1
