SELECT ticker, time, close AS price, open, high, low, coalesce(volume, 0) AS volume, close - previous AS change,
       CASE WHEN change IS NULL THEN NULL WHEN previous = 0 THEN 0 ELSE change / previous * 100 END AS change_percent
FROM (SELECT *, lag(close, 1, close) OVER (PARTITION BY ticker ORDER BY time) AS previous FROM bars WHERE time <= $as_of)
QUALIFY time = max(time) OVER (PARTITION BY ticker)
