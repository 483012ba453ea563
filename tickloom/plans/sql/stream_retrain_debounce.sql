WITH RECURSIVE times AS (SELECT ticker, time FROM signals WHERE feed IN ('sentiment', 'picks')),
walk AS (
    SELECT ticker, min(time) AS request_time, 1::BIGINT AS request_no FROM times GROUP BY ticker
    UNION ALL
    SELECT ticker, min(time), request_no + 1 FROM walk JOIN times USING (ticker)
    WHERE time >= request_time + INTERVAL 30 MINUTE GROUP BY ticker, request_no)
SELECT * FROM walk
