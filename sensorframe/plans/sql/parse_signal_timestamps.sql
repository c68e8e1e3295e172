SELECT reading_id,
    CASE
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?')
            AND text[1:4] > '0000' AND text[12:13] < '24' AND text[18:19] < '60'
        THEN try_cast(text AS TIMESTAMP)
    END AS ts,
    CASE WHEN ts IS NOT NULL THEN 'ok' WHEN coalesce(text, '') = '' THEN 'missing' ELSE 'invalid' END AS status
FROM (SELECT reading_id, trim(ts_corr, ' ') AS text FROM wearable_signals)
