WITH series AS (
    SELECT session_id, 0 AS live, pos AS id, tick, gsr FROM ${baseline_tails}
    UNION ALL
    SELECT session_id, 1, record_id, tick, gsr
    FROM ${stream_clock_shift} JOIN ${stream_parse_records} USING (record_id, session_id)
)
SELECT session_id, (sum(live) OVER so_far // 100)::BIGINT AS hop_no, id AS last_record_id,
    count(*) OVER buffer AS buffer_rows, (sum(1 - live) OVER buffer)::BIGINT AS seed_rows,
    min(tick) OVER buffer AS min_tick, max(tick) OVER buffer AS max_tick,
    avg(CASE WHEN gsr > 0 THEN gsr END) OVER buffer AS mean_gsr
FROM series
WINDOW so_far AS (PARTITION BY session_id ORDER BY live, id),
    buffer AS (PARTITION BY session_id ORDER BY live, id ROWS 2999 PRECEDING)
QUALIFY live = 1 AND sum(live) OVER so_far % 100 = 0
