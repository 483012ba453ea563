SELECT ticker, timeframe, time_bucket(timeframe::INTERVAL, time) AS bucket, first(open ORDER BY time) AS open,
       max(high) AS high, min(low) AS low, last(close ORDER BY time) AS close, coalesce(sum(volume), 0)::BIGINT AS volume
FROM (SELECT *, unnest(['30min', '1hour']) AS timeframe FROM bars)
WHERE ticker IN (SELECT upper(unnest(watchlist)) FROM account_settings)
  AND if(timeframe = '1hour', date_trunc('hour', time), time)
      BETWEEN TIMESTAMPTZ '2024-03-04 15:07:00+00' AND TIMESTAMPTZ '2024-03-11 17:00:00+00'
GROUP BY 1, 2, 3
