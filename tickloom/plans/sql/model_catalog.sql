SELECT ['model', 'ticker', 'horizon', 'all'][grouping(symbol, minutes) + 1] AS grain, coalesce(symbol, '*') AS ticker,
       coalesce(minutes, 0) AS horizon, count(DISTINCT (symbol, minutes)) AS model_count,
       count(DISTINCT symbol) AS ticker_count, count(DISTINCT minutes) AS horizon_count, max(time) AS last_trained
FROM (SELECT ticker AS symbol, horizon AS minutes, time FROM training_runs WHERE status = 'success')
GROUP BY CUBE (symbol, minutes)
