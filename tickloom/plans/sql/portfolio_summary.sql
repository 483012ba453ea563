WITH parts AS (
    SELECT account_id, coalesce(n, 0) AS positions_count, coalesce(worth, 0) AS invested, coalesce(last_cash, 0) AS cash,
           coalesce(earned, 0) AS day_change
    FROM account_settings
    LEFT JOIN (SELECT account_id, count(*) AS n, sum(market_value) AS worth FROM {{holdings}} GROUP BY ALL) USING (account_id)
    LEFT JOIN (SELECT account_id, last(cash ORDER BY time, cash) AS last_cash FROM equity_points
               WHERE cash IS NOT NULL AND time <= $as_of GROUP BY ALL) USING (account_id)
    LEFT JOIN (SELECT account_id, sum(0.01 * qty * current_price) AS earned FROM {{known_trades}}
               WHERE side = 'sell' AND time > $as_of - INTERVAL 24 HOUR GROUP BY ALL) USING (account_id))
SELECT account_id, positions_count, invested, cash, invested + cash AS total_value, 0.8 * cash AS buying_power, day_change,
       if(total_value > 0, day_change / total_value, 0) AS day_change_pct, least(positions_count / 5, 1) AS diversification_score
FROM parts
