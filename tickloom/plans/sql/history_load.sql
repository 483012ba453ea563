WITH chosen AS (
    SELECT *, list_position(['flatfeed', 'seriesfeed', 'listfeed'], source) AS preference
    FROM {{history_offers}} WHERE time >= $as_of - INTERVAL 30 DAY AND source != 'keyedfeed'
    QUALIFY preference = min(preference) OVER (PARTITION BY ticker))
SELECT c.ticker, c.time, source, c.open, c.high, c.low, c.close, c.volume, b.ticker IS NULL AS inserted
FROM chosen c LEFT JOIN bars b ON b.ticker = c.ticker AND b.time = c.time
QUALIFY row_number() OVER (PARTITION BY c.ticker, c.time ORDER BY payload_id, item) = 1
