SELECT account_id, ticker, if(side = 'short', 'BUY', 'SELL') AS side, abs(qty::BIGINT) AS quantity, price,
       quantity * price AS estimated_value, $as_of AS created_at
FROM {{holdings}} JOIN {{confirmed_actions}} USING (account_id) LEFT JOIN {{latest_closes}} USING (ticker)
WHERE action = 'CLOSE_ALL_POSITIONS' AND qty != 0
