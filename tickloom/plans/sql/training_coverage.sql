WITH counts AS (
    SELECT ticker, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
    FROM bars WHERE time BETWEEN $as_of - INTERVAL 14 DAY AND $as_of GROUP BY ticker)
SELECT *, if(max(row_count) OVER () < 150, row_number() OVER (ORDER BY row_count DESC, ticker) <= 5, row_count >= 150) AS included,
       max(row_count) OVER () < 150 AS degraded_mode
FROM counts
