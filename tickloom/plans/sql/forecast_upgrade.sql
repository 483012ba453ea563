SELECT forecast_id, ticker, time, if(upgraded, horizon_minutes, horizon) AS horizon, predicted_price,
       if(upgraded, time + to_minutes(horizon_minutes), TRY_CAST(eta AS TIMESTAMPTZ)) AS eta, upgraded
FROM (SELECT *, horizon IS NULL AND horizon_minutes IS NOT NULL AS upgraded FROM forecasts)
