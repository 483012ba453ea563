SELECT ticker, time, payload_id, open, high, low, close, volume
FROM {{history_offers}} ANTI JOIN bars USING (ticker, time)
QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY payload_id, item) = 1
