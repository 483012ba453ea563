SELECT time_bucket(INTERVAL 30 MINUTE, due_time) + to_minutes(30 * step) AS window_end, horizon, count(*) AS forecast_count,
       avg(abs(predicted - actual)) AS mae, avg(deviation) AS mape, sqrt(avg(pow(predicted - actual, 2))) AS rmse
FROM (SELECT *, unnest(generate_series(1, 48)) AS step FROM {{forecast_settlement}} WHERE predicted + actual IS NOT NULL)
GROUP BY ALL
