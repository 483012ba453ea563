WITH labelled AS (SELECT *, (predicted_price - price) / price AS c FROM {{forecast_labels}}),
best AS (
    SELECT * EXCLUDE (price), confidence * abs(c) * 10 AS merit FROM labelled WHERE abs(c) > 0.03
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY merit DESC, horizon) = 1)
SELECT ticker, price, CASE WHEN c > 0 THEN 'BUY' WHEN c < 0 THEN 'SELL' ELSE 'HOLD' END AS action,
       least(coalesce(merit, 0.5), 1) AS strength,
       CASE WHEN strength < 0.3 THEN 'LOW' WHEN strength > 0.7 THEN 'HIGH' ELSE 'MEDIUM' END AS risk_level,
       horizon, confidence, c AS predicted_return, predicted_price AS target_price,
       price * CASE WHEN c > 0 THEN 0.95 WHEN c < 0 THEN 1.05 END AS stop_loss, $as_of + to_minutes(horizon) AS expires_at
FROM (SELECT DISTINCT ticker, price FROM labelled) LEFT JOIN best USING (ticker)
