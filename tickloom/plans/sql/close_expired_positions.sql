SELECT h.account_id, h.ticker, if(h.side = 'short', 'buy', 'sell') AS side, abs(h.qty::BIGINT) AS qty,
       max(t.time) AS entry_time, (epoch_us($as_of) - epoch_us(entry_time)) / 3600e6 AS hours_held
FROM {{holdings}} h
JOIN {{known_trades}} t ON t.account_id = h.account_id AND t.ticker = h.ticker AND t.side = if(h.side = 'short', 'sell', 'buy')
LEFT JOIN account_settings s ON s.account_id = h.account_id
WHERE h.qty != 0 GROUP BY 1, 2, 3, 4 HAVING hours_held >= coalesce(max(max_hold_hours), 4)
