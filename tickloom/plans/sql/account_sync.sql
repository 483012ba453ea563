WITH accounts AS (
    SELECT *, json_merge_patch('{"portfolio_value": 0, "cash": 0, "buying_power": 0, "equity": 0,
                                 "daytrading_buying_power": 0, "daytrade_count": 0}', doc) AS filled
    FROM {{responses}} WHERE kind = 'account' AND account_id IS NOT NULL AND len(json_keys(doc)) > 0)
SELECT payload_id, account_id, poll_time AS time, number(filled -> '$.portfolio_value') AS portfolio_value,
       number(filled -> '$.cash') AS cash, number(filled -> '$.buying_power') AS buying_power,
       number(filled -> '$.equity') AS equity, number(filled -> '$.daytrading_buying_power') AS day_trade_buying_power,
       trunc(number(filled -> '$.daytrade_count'))::INT AS daytrade_count,
       (doc -> '$.trading_blocked')::VARCHAR IS NOT DISTINCT FROM 'true' AS trading_blocked,
       (doc -> '$.account_blocked')::VARCHAR IS NOT DISTINCT FROM 'true' AS account_blocked,
       (doc -> '$.pattern_day_trader')::VARCHAR IS NOT DISTINCT FROM 'true' AS pattern_day_trader,
       json_exists(doc, '$.equity') AS equity_point
FROM accounts
WHERE portfolio_value + cash + buying_power + equity + day_trade_buying_power + daytrade_count IS NOT NULL
