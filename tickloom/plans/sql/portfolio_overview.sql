WITH accounts AS (
    SELECT account_id, coalesce(number(doc -> '$.portfolio_value'), 0) AS total_value,
           coalesce(number(doc -> '$.cash'), 0) AS cash, coalesce(number(doc -> '$.equity'), 0) AS equity
    FROM {{responses}}
    WHERE kind = 'account' AND account_id IS NOT NULL AND poll_time <= $as_of AND len(json_keys(doc)) > 0
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY poll_time DESC, payload_id DESC) = 1)
SELECT accounts.*, count(ticker) AS positions_count, coalesce(sum(unrealized_pnl), 0) AS total_profit,
       if(equity > 0, total_profit / equity * 100, 0) AS total_profit_percent
FROM accounts LEFT JOIN {{open_positions}} USING (account_id) GROUP BY 1, 2, 3, 4
