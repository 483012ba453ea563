SELECT ticker, poll_time AS time, first(open ORDER BY preference) AS open, first(high ORDER BY preference) AS high,
       first(low ORDER BY preference) AS low, median(price) AS close, first(volume ORDER BY preference) AS volume,
       first(change ORDER BY preference) AS change, first(change_pct ORDER BY preference) AS change_pct,
       string_agg(source, ',' ORDER BY preference) AS sources_used
FROM {{counting_readings}} GROUP BY ticker, poll_time
