WITH losses AS (
    SELECT account_id, first(equity_value ORDER BY time, equity_value DESC)
                     - first(equity_value ORDER BY time DESC, equity_value DESC) AS lost
    FROM equity_points WHERE equity_value IS NOT NULL AND time BETWEEN date_trunc('day', $as_of) AND $as_of GROUP BY ALL)
SELECT account_id, ticker, abs(market_value) / nullif(sum(abs(market_value)) OVER (PARTITION BY account_id), 0) AS weight,
       coalesce(unrealized_pl_pct <= -0.05, false) AS stop_loss, coalesce(unrealized_pl_pct >= 0.03, false) AS take_profit,
       coalesce(abs(market_value) > 10000, false) AS oversize, coalesce(weight > 0.2, false) AS overweight,
       coalesce(lost > 2000, false) AS daily_loss
FROM {{holdings}} LEFT JOIN losses USING (account_id)
