WITH labelled AS (
    SELECT ticker, time, open, high, low, close, volume, lag(close, 1) OVER w AS prev_close,
           lag(close, 5) OVER w AS prev_close_5, lag(close, 15) OVER w AS prev_close_15,
           lead(close, 1) OVER w AS target_15, lead(close, 2) OVER w AS target_30, lead(close, 4) OVER w AS target_60
    FROM bars
    WHERE time BETWEEN $as_of - INTERVAL 14 DAY AND $as_of
      AND ticker IN (SELECT ticker FROM {{training_coverage}} WHERE included)
    WINDOW w AS (PARTITION BY ticker ORDER BY time)
    QUALIFY target_15 + target_30 + target_60 IS NOT NULL)
SELECT labelled.* EXCLUDE (target_15, target_30, target_60), close - prev_close AS price_change,
       close - prev_close_5 AS price_change_5, close - prev_close_15 AS price_change_15,
       (high - low) / nullif(close, 0) AS volatility, hour(time)::INT AS hour_of_day, (isodow(time) - 1)::INT AS day_of_week,
       coalesce(s.sentiment, median(s.sentiment) OVER (), 0) AS sentiment,
       coalesce(s.expected_gain, median(s.expected_gain) OVER (), 0) AS expected_gain,
       (s.sentiment IS NULL)::INT AS sentiment_missing, (s.expected_gain IS NULL)::INT AS expected_gain_missing,
       target_15, target_30, target_60
FROM labelled JOIN (SELECT * EXCLUDE (close) FROM {{signals_asof}}) s USING (ticker, time)
