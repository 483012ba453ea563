SELECT coalesce(model_version, 'unknown') AS model_version, s.horizon, count(*) AS forecast_count,
       avg(abs(predicted - actual)) AS mae, avg(abs(deviation)) AS mape,
       if(count(DISTINCT actual) > 1, 1 - sum(pow(predicted - actual, 2)) / (count(*) * var_pop(actual)), NULL) AS r2
FROM {{forecast_settlement}} s JOIN forecasts USING (forecast_id) WHERE predicted + actual IS NOT NULL GROUP BY 1, 2
