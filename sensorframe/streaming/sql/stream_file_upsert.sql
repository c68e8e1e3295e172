SELECT path, file_id, status, uploads, count(line_no) AS samples, min(time_s) AS first_time_s, max(time_s)
    AS last_time_s
FROM ${quarantine_session_files}
JOIN (SELECT path, count(*) AS uploads FROM landing_files GROUP BY path) USING (path)
LEFT JOIN ${ingest_uploads} USING (file_id)
GROUP BY ALL
