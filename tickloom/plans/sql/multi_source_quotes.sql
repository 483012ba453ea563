SELECT poll_time, ticker, avg(price) OVER poll AS price, open, high, low, change, change_pct, volume, market_cap,
       pe_ratio, source AS primary_source, (count(*) OVER poll)::INT AS sources_count,
       string_agg(source, ',') OVER poll AS sources_used
FROM {{batch_readings}}
WINDOW poll AS (PARTITION BY poll_time, ticker ORDER BY preference ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY preference = min(preference) OVER poll
