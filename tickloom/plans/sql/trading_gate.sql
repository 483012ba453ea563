SELECT account_id, count(trade_id) AS trades_today, coalesce(sum(current_price * trunc(qty)), 0) AS day_volume,
       CASE WHEN NOT EXISTS (FROM {{trading_hours}} WHERE $as_of BETWEEN opens AND closes) THEN 'market_closed'
            WHEN enabled IS NOT TRUE THEN 'disabled'
            WHEN emergency_stop OR (daily_cap > 0 AND day_volume >= daily_cap) THEN 'risk_blocked'
            ELSE 'active' END AS status
FROM account_settings LEFT JOIN (FROM {{known_trades}} WHERE time >= date_trunc('day', $as_of)) USING (account_id)
GROUP BY account_id, enabled, emergency_stop, daily_cap
