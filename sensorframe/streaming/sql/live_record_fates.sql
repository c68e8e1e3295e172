SELECT record_id, session_id,
    CASE WHEN status <> 'ok' THEN status WHEN abs(time_s * 100) < 4e18 THEN 'applied' ELSE 'time_out_of_range' END AS fate
FROM ${stream_parse_records}
