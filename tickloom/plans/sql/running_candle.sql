SELECT ticker, time, date_trunc('hour', time) AS hour_start, first_value(open) OVER so_far AS open,
       max(high) OVER so_far AS high, min(low) OVER so_far AS low, close
FROM bars WINDOW so_far AS (PARTITION BY ticker, date_trunc('hour', time) ORDER BY time)
