SELECT horizon, count(*) AS forecast_count, avg(abs(predicted - actual)) AS mae, avg(deviation) AS mape,
       sqrt(avg(pow(predicted - actual, 2))) AS rmse
FROM {{forecast_settlement}} WHERE predicted + actual IS NOT NULL AND due_time >= $as_of - INTERVAL 24 HOUR GROUP BY ALL
