-- Walks each account's day with the list of its accepted orders.
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT c.*, s.* EXCLUDE (account_id, watchlist, excluded_tickers, emergency_action), run_time::DATE AS day,
           row_number() OVER (PARTITION BY account_id, day ORDER BY run_time, ticker) AS n,
           coalesce(run_time <= closes, false) AS market_open
    FROM {{order_candidates}} c JOIN account_settings s USING (account_id)
    ASOF LEFT JOIN {{trading_hours}} ON opens <= run_time),
walk AS (
    SELECT DISTINCT account_id, day, 0::BIGINT AS n, '' AS decision, 0::DOUBLE AS spent,
           []::STRUCT(ticker VARCHAR, placed TIMESTAMPTZ, spent DOUBLE)[] AS taken
    FROM candidates
    UNION ALL
    SELECT account_id, day, n, verdict, if(verdict = 'accepted', spent + notional, spent),
           if(verdict = 'accepted', list_append(taken, {'ticker': ticker, 'placed': run_time, 'spent': spent + notional}), taken)
    FROM (
        SELECT c.*, spent, taken, CASE
            WHEN NOT market_open THEN 'market_closed'
            WHEN enabled IS NOT TRUE THEN 'disabled'
            WHEN emergency_stop OR (daily_cap > 0 AND [o.spent FOR o IN taken IF o.placed < run_time][-1] >= daily_cap) THEN 'risk_blocked'
            WHEN per_run > 0 AND len([o FOR o IN taken IF o.placed = run_time]) >= per_run THEN 'run_full'
            WHEN [o.placed FOR o IN taken IF o.ticker = c.ticker][-1] + to_minutes(cooldown_minutes) > run_time THEN 'cooldown'
            WHEN per_ticker > 0 AND len([o FOR o IN taken IF o.ticker = c.ticker]) >= per_ticker THEN 'ticker_limit'
            WHEN daily_cap > 0 AND spent + notional > daily_cap THEN 'daily_cap'
            ELSE 'accepted' END AS verdict
        FROM walk JOIN candidates c ON c.account_id = walk.account_id AND c.day = walk.day AND c.n = walk.n + 1))
SELECT account_id, run_time, ticker, side, qty, notional, decision, spent FROM candidates JOIN walk USING (account_id, day, n)
