WITH days AS (
    SELECT account_id, time::DATE AS day, last(equity_value ORDER BY time, equity_value) AS equity
    FROM equity_points WHERE equity_value IS NOT NULL AND time <= $as_of GROUP BY 1, 2)
SELECT account_id, count(r) AS return_count, avg(r) AS mean_return, stddev_samp(r) AS return_stddev,
       if(return_stddev >= 1e-12, mean_return / return_stddev * sqrt(252), NULL) AS sharpe
FROM (SELECT account_id, equity / nullif(lag(equity) OVER (PARTITION BY account_id ORDER BY day), 0) - 1 AS r FROM days)
GROUP BY account_id
