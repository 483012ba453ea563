WITH candles AS (
    SELECT ticker, timeframe, time_bucket(timeframe::INTERVAL, time, TIMESTAMPTZ '2000-01-03 00:00:00+00') AS bucket,
           first(open ORDER BY time) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY time) AS close,
           sum(volume)::BIGINT AS volume
    FROM (SELECT *, unnest(['45 minutes', '7 days']) AS timeframe FROM bars) GROUP BY 1, 2, 3)
SELECT *, (row_number() OVER (PARTITION BY ticker, timeframe ORDER BY bucket DESC))::INT AS place
FROM candles QUALIFY place <= 100
