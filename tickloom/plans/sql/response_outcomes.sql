-- The ingest log without its free-text note.
WITH counts AS (
    SELECT payload_id, count(*) AS found
    FROM (SELECT payload_id FROM {{valid_readings}} UNION ALL SELECT payload_id FROM {{history_offers}}) GROUP BY ALL)
SELECT payload_id, kind, source, ticker, poll_time, http_status,
       CASE WHEN http_status IS NULL THEN 'exception'
            WHEN http_status != 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'parse_error'
            WHEN found > 0 THEN 'ok'
            WHEN source = 'keyedfeed' AND (json_exists(doc, '$.Note') OR json_exists(doc, '$.Information')) THEN 'rate_limit'
            WHEN source = 'seriesfeed' AND (doc ->> '$.status') = 'error' THEN 'api_error'
            ELSE 'empty' END AS status,
       coalesce(found, 0) AS record_count
FROM {{responses}} LEFT JOIN counts USING (payload_id) WHERE kind IN ('quote', 'history')
