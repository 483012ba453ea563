WITH candles AS (
    SELECT ticker, timeframe, time_bucket(timeframe::INTERVAL, time) AS bucket, first(open ORDER BY time) AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY time) AS close,
           coalesce(sum(volume), 0)::BIGINT AS volume
    FROM (SELECT *, unnest(['1min', '5min', '15min', '30min', '1hour', '4hour', '1day']) AS timeframe FROM bars)
    WHERE time <= $as_of GROUP BY 1, 2, 3),
newest AS (FROM candles QUALIFY row_number() OVER (PARTITION BY ticker, timeframe ORDER BY bucket DESC) <= 100)
SELECT *, (row_number() OVER (PARTITION BY ticker, timeframe ORDER BY bucket))::INT AS place,
       epoch(bucket)::BIGINT AS epoch_seconds
FROM newest
