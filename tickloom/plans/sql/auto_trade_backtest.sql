WITH orders AS MATERIALIZED (
    SELECT account_id, run_time, ticker, r.side, r.qty, price AS entry_price, if(r.side = 'sell', -1, 1) AS direction,
           run_time + to_hours(greatest(coalesce(max_hold_hours, 4), 0)) AS deadline
    FROM {{auto_trade_run}} r JOIN {{order_candidates}} USING (account_id, run_time, ticker) JOIN account_settings USING (account_id)
    WHERE decision = 'accepted' AND run_time <= $as_of),
paths AS (
    SELECT o.*, time, close, direction * (close - entry_price) / entry_price AS gain, gain <= -0.05 OR gain >= 0.03 AS ends
    FROM orders o LEFT JOIN (FROM bars WHERE close > 0) b
      ON b.ticker = o.ticker AND time > run_time AND time <= least(deadline, $as_of))
SELECT account_id, run_time, ticker, side, qty, entry_price,
       CASE WHEN ends THEN if(gain < 0, 'stop_loss', 'take_profit') WHEN deadline > $as_of THEN 'open' ELSE 'expired' END AS outcome,
       CASE WHEN ends THEN time WHEN deadline <= $as_of THEN deadline END AS exit_time,
       coalesce(close, entry_price) AS exit_price, direction * qty * (exit_price - entry_price) AS pnl
FROM paths
QUALIFY row_number() OVER (PARTITION BY account_id, run_time, ticker ORDER BY if(ends, time, NULL) NULLS LAST, time DESC) = 1
