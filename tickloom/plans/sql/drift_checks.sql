SELECT time_bucket(INTERVAL 30 MINUTE, due_time - INTERVAL 1 MICROSECOND) + INTERVAL 30 MINUTE AS check_time,
       count(*) AS settled_count, count(*) FILTER (drift) AS drift_count, max(deviation) AS max_deviation,
       drift_count > 0 AS retrain
FROM {{forecast_settlement}} WHERE state = 'settled' GROUP BY 1
