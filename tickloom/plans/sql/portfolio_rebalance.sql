WITH prices AS (
    SELECT ticker, arg_max(close, time) AS price FROM bars WHERE time <= $as_of AND close > 0 AND NOT isnan(close) GROUP BY ALL),
held AS (SELECT account_id, ticker, side, abs(qty::BIGINT) AS shares, price FROM {{holdings}} LEFT JOIN prices USING (ticker) WHERE qty != 0),
accounts AS (
    SELECT account_id, excluded_tickers, 5 - (SELECT count(*) FROM held h WHERE h.account_id = a.account_id) AS n,
           coalesce((SELECT last(e.cash ORDER BY time, e.cash) FROM equity_points e
                     WHERE e.account_id = a.account_id AND e.cash IS NOT NULL AND time <= $as_of), 0) AS cash,
           coalesce((SELECT sum(shares * price) FROM held h WHERE h.account_id = a.account_id), 0) AS invested
    FROM account_settings a),
solvent AS (SELECT *, cash + invested AS worth FROM accounts WHERE cash + invested > 0),
advised AS (
    SELECT ticker, score FROM signals WHERE feed = 'recommendations' AND time <= $as_of
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY time DESC, signal_id DESC) = 1),
proposals AS (
    SELECT account_id, ticker, if(side = 'short', 'buy', 'sell') AS side, 'trim' AS reason,
           shares - floor(round(0.2 * worth / price, 9))::BIGINT AS qty, price, worth
    FROM held JOIN solvent USING (account_id) WHERE round(shares * price / worth, 9) > 0.25
    UNION ALL
    SELECT account_id, r.ticker, 'buy', 'diversify', floor(round(least(0.2 * worth, (cash - 5000) / n) / price, 9))::BIGINT, price, worth
    FROM solvent a, (FROM advised JOIN prices USING (ticker) WHERE score >= 0.85 AND NOT isnan(score)) r
    WHERE n > 0 AND NOT coalesce(list_contains(excluded_tickers, r.ticker), false)
      AND NOT EXISTS (FROM held h WHERE h.account_id = a.account_id AND h.ticker = r.ticker)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY score DESC, r.ticker) <= n)
FROM proposals WHERE qty > 0
