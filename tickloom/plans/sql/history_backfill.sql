WITH candidates AS (
    SELECT * RENAME (source AS origin) FROM {{history_offers}}
    QUALIFY source != 'keyedfeed' OR count(*) FILTER (source != 'keyedfeed') OVER (PARTITION BY ticker) < 100
    UNION ALL BY NAME
    SELECT *, 'stored' AS origin FROM bars
    WHERE time BETWEEN $as_of - INTERVAL 60 DAY AND $as_of AND ticker IN (SELECT ticker FROM payloads WHERE kind = 'history'))
SELECT ticker, time, origin, open, high, low, close, volume FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY ticker, time
    ORDER BY list_position(['stored', 'flatfeed', 'seriesfeed', 'listfeed', 'keyedfeed'], origin), payload_id, item) = 1
