WITH scheduled AS (
    SELECT forecast_id, ticker, coalesce(horizon, horizon_minutes, 60) AS minutes, predicted_price,
           if(coalesce(eta, '') = '', time + to_minutes(minutes), coalesce(TRY_CAST(eta AS TIMESTAMPTZ), $as_of)) AS due_time
    FROM forecasts WHERE time <= $as_of)
SELECT forecast_id, f.ticker, minutes AS horizon, due_time, if(due_time <= $as_of, 'settled', 'pending') AS state,
       predicted_price AS predicted, if(state = 'settled', close, NULL) AS actual,
       abs(predicted - actual) / nullif(actual, 0) AS deviation, coalesce(deviation > 0.08, false) AS drift
FROM scheduled f ASOF LEFT JOIN (FROM bars WHERE close IS NOT NULL) b ON b.ticker = f.ticker AND b.time <= due_time
