SELECT q.*, b.ticker IS NULL AS inserted
FROM {{consensus_quotes}} q LEFT JOIN bars b ON b.ticker = q.ticker AND b.time = q.time
