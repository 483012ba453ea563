WITH listed AS (
    SELECT ticker, 'holding' AS origin, row_number() OVER (ORDER BY account_id, ticker) AS item FROM {{holdings}}
    UNION ALL
    SELECT ticker, 'pick', row_number() OVER (ORDER BY time DESC, signal_id) FROM signals WHERE feed = 'picks' AND time <= $as_of)
SELECT ticker, row_number() OVER (ORDER BY origin, item) AS place, origin
FROM (FROM listed QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY origin, item) = 1)
