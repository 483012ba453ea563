-- The table statistics that do not depend on how the tables are stored.
SELECT table_name, count(time) AS row_count, count(DISTINCT time::DATE) AS date_count, min(time) AS first_time,
       max(time) AS last_time
FROM (SELECT 'bars' AS table_name, time FROM bars
      UNION ALL SELECT 'forecasts', time FROM forecasts
      UNION ALL SELECT 'signals', time FROM signals
      UNION ALL SELECT 'equity_points', time FROM equity_points
      UNION ALL SELECT 'position_history', time FROM position_history
      UNION ALL SELECT 'trades', time FROM trades
      UNION ALL SELECT 'training_runs', time FROM training_runs)
RIGHT JOIN unnest(['bars', 'forecasts', 'signals', 'equity_points', 'position_history', 'trades', 'training_runs'])
    AS names(table_name) USING (table_name)
GROUP BY table_name
