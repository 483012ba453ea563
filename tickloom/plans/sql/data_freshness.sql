SELECT table_name, entity, max(time) AS last_time, (epoch_us($as_of) - epoch_us(last_time)) // 1000000 AS age_seconds
FROM (SELECT 'bars' AS table_name, ticker AS entity, time FROM bars
      UNION ALL SELECT 'forecasts', ticker, time FROM forecasts
      UNION ALL SELECT 'equity_points', account_id::VARCHAR, time FROM equity_points
      UNION ALL SELECT 'position_history', account_id::VARCHAR, time FROM position_history)
WHERE time <= $as_of GROUP BY 1, 2
