FROM forecasts WHERE horizon IS NOT NULL AND predicted_price IS NOT NULL AND time <= $as_of
QUALIFY time = max(time) OVER (PARTITION BY ticker)
    AND forecast_id = max(forecast_id) OVER (PARTITION BY ticker, time, horizon)
