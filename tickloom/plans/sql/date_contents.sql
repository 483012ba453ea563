-- What each date must hold after compaction.
SELECT table_name, time::DATE AS data_date, data_date + 1 <= $as_of - to_days(warm_days) AS cold, count(*) AS row_count,
       count(DISTINCT ticker) AS ticker_count, min(time) AS first_time, max(time) AS last_time
FROM (SELECT 'bars' AS table_name, 7 AS warm_days, ticker, time FROM bars
      UNION ALL SELECT 'forecasts', 3, ticker, time FROM forecasts)
GROUP BY table_name, data_date, warm_days
