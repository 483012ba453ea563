SELECT ticker, horizon, time, price AS current_price, predicted_price,
       (predicted_price - price) / nullif(price, 0) AS change_pct, time + to_minutes(horizon) AS eta
FROM (SELECT *, first_value(current_price) OVER (PARTITION BY ticker ORDER BY forecast_id DESC) AS price
      FROM {{current_forecasts}})
