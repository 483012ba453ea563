WITH newest AS (
    SELECT ticker, time, open, high, low, close, volume, lag(close, 1) OVER w AS prev_close,
           lag(close, 5) OVER w AS prev_close_5, lag(close, 15) OVER w AS prev_close_15
    FROM bars WHERE time <= $as_of WINDOW w AS (PARTITION BY ticker ORDER BY time)
    QUALIFY row_number() OVER w >= 20 AND lead(time) OVER w IS NULL)
SELECT newest.*, close - prev_close AS price_change, close - prev_close_5 AS price_change_5,
       close - prev_close_15 AS price_change_15, (high - low) / nullif(close, 0) AS volatility,
       hour(time)::INT AS hour_of_day, (isodow(time) - 1)::INT AS day_of_week, sentiment, expected_gain,
       (sentiment IS NULL)::INT AS sentiment_missing, (expected_gain IS NULL)::INT AS expected_gain_missing
FROM newest LEFT JOIN {{latest_signals}} USING (ticker)
