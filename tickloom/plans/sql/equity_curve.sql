SELECT account_id, date_trunc('hour', time) AS hour_start, avg(equity_value) AS avg_equity, max(equity_value) AS max_equity,
       min(equity_value) AS min_equity, avg(cash) AS avg_cash, avg(buying_power) AS avg_buying_power, count(*) AS data_points
FROM equity_points WHERE time > $as_of - INTERVAL 30 DAY AND time <= $as_of GROUP BY ALL
