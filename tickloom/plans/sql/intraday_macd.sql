-- Weights are below 1e-16 beyond 500 rows for span 26, and beyond 170 rows for span 9.
WITH lines AS (
    SELECT ticker, time, close,
           list_sum(list_transform(back, lambda x, k: x * pow(11 / 13, k - 1))) * (2 / 13) / (1 - pow(11 / 13, len(back))) AS ema_12,
           list_sum(list_transform(back, lambda x, k: x * pow(25 / 27, k - 1))) * (2 / 27) / (1 - pow(25 / 27, len(back))) AS ema_26
    FROM (SELECT *, list(close) OVER (PARTITION BY ticker ORDER BY time DESC ROWS BETWEEN CURRENT ROW AND 500 FOLLOWING) AS back
          FROM bars WHERE close IS NOT NULL))
SELECT ticker, time, close, ema_12, ema_26, ema_12 - ema_26 AS macd,
       list_sum(list_transform(back, lambda x, k: x * pow(8 / 10, k - 1))) * (2 / 10) / (1 - pow(8 / 10, len(back))) AS macd_signal,
       macd - macd_signal AS macd_histogram
FROM (SELECT *, list(ema_12 - ema_26) OVER (PARTITION BY ticker ORDER BY time DESC ROWS BETWEEN CURRENT ROW AND 170 FOLLOWING) AS back
      FROM lines)
