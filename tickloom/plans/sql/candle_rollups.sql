SELECT ticker, timeframe, time_bucket(timeframe::INTERVAL, time) AS bucket, first(open ORDER BY time) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY time) AS close, sum(volume)::BIGINT AS volume,
       count(*) AS bar_count
FROM (SELECT *, unnest(['15min', '1hour', '1day']) AS timeframe FROM bars)
GROUP BY 1, 2, 3
