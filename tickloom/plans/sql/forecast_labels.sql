SELECT ticker, horizon, price, predicted_price, c * 100 AS change_percent, least(0.9, 0.7 + 2 * abs(c)) AS confidence,
       CASE WHEN c > 0.02 THEN 'BULLISH' WHEN c < -0.02 THEN 'BEARISH' ELSE 'NEUTRAL' END AS trend,
       CASE WHEN abs(c) > 0.05 THEN 'HIGH' WHEN abs(c) > 0.02 THEN 'MEDIUM' ELSE 'LOW' END AS volatility
FROM (SELECT *, (predicted_price - price) / price AS c
      FROM {{current_forecasts}} JOIN {{latest_closes}} USING (ticker) WHERE price != 0)
