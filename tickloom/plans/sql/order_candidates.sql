WITH deciding AS (
    FROM forecasts WHERE horizon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY horizon = 60 DESC, horizon, forecast_id DESC) = 1),
moves AS (
    SELECT f.ticker, f.time AS run_time, horizon, coalesce(nullif(close, 0), current_price) AS price, predicted_price,
           (predicted_price - price) / price AS change_pct
    FROM deciding f ASOF LEFT JOIN (FROM bars WHERE close IS NOT NULL) b ON b.ticker = f.ticker AND b.time <= f.time),
watchers AS (SELECT DISTINCT account_id, buy_threshold, sell_threshold, trade_qty, unnest(watchlist) AS ticker FROM account_settings)
SELECT account_id, run_time, ticker, horizon,
       CASE WHEN change_pct >= coalesce(buy_threshold, 0.05) THEN 'buy'
            WHEN change_pct <= -coalesce(sell_threshold, 0.05) THEN 'sell' END AS side,
       coalesce(trade_qty, 1) AS qty, price, predicted_price, change_pct, price * qty AS notional
FROM moves JOIN watchers USING (ticker) WHERE price != 0 AND predicted_price != 0 AND side IS NOT NULL
