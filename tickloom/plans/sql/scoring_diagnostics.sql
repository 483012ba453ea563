WITH models AS (
    FROM training_runs WHERE status = 'success' AND time <= $as_of
    QUALIFY row_number() OVER (PARTITION BY ticker, horizon ORDER BY time DESC, run_id DESC) = 1),
cells AS (
    SELECT ticker, horizon, least(coalesce(n, 0), 60)::INT AS bar_count, run_id,
           list_distinct(coalesce(features, [])) AS expected,
           ['open', 'high', 'low', 'close', 'volume', 'prev_close', 'prev_close_5', 'prev_close_15', 'price_change',
            'price_change_5', 'price_change_15', 'volatility', 'hour_of_day', 'day_of_week', 'sentiment',
            'expected_gain', 'sentiment_missing', 'expected_gain_missing'] AS built
    FROM (SELECT ticker, unnest([15, 30, 60]) AS horizon FROM {{watched_tickers}})
    LEFT JOIN (SELECT ticker, count(*) AS n FROM bars WHERE time <= $as_of GROUP BY ticker) USING (ticker)
    LEFT JOIN models USING (ticker, horizon))
SELECT ticker, horizon, bar_count, run_id,
       CASE WHEN bar_count < 20 THEN 'insufficient_rows' WHEN run_id IS NULL THEN 'no_model' ELSE 'ok' END AS status,
       if(status = 'ok', coalesce(array_to_string(list_sort([f FOR f IN expected IF f NOT IN built]), ','), ''), NULL) AS missing_features,
       if(status = 'ok', coalesce(array_to_string(list_sort([f FOR f IN built IF f NOT IN expected]), ','), ''), NULL) AS extra_features
FROM cells
