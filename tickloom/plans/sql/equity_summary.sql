WITH hours AS (
    SELECT account_id, count(*)::INT AS hour_count, first(avg_equity ORDER BY hour_start) AS first_equity,
           last(avg_equity ORDER BY hour_start) AS latest_equity, min(avg_equity) AS min_equity, max(avg_equity) AS max_equity
    FROM (FROM {{equity_curve}} QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY hour_start DESC) <= 168)
    GROUP BY account_id)
SELECT hours.*, latest_equity - first_equity AS change_absolute,
       (latest_equity - first_equity) / nullif(first_equity, 0) * 100 AS change_percent, avg(equity_value) AS day_equity,
       avg(cash) AS day_cash, avg(buying_power) AS day_buying_power, count(time) AS day_points
FROM hours LEFT JOIN (FROM equity_points WHERE time > $as_of - INTERVAL 24 HOUR AND time <= $as_of) USING (account_id)
GROUP BY ALL
