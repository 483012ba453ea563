SELECT poll_time, ticker, source, price, median(price) OVER poll AS median_price,
       (count(*) OVER poll)::INT AS source_count,
       if(median_price = 0, 0, (price - median_price) / median_price) AS delta_pct
FROM {{counting_readings}} WINDOW poll AS (PARTITION BY poll_time, ticker)
