WITH moves AS (
    SELECT ticker, first(close ORDER BY time) AS open_price, last(close ORDER BY time) AS close_price,
           (close_price - open_price) / open_price * 100 AS change_percent, max(high) AS high, min(low) AS low
    FROM bars WHERE time > date_trunc('day', $as_of) AND time <= $as_of
    GROUP BY ticker HAVING open_price > 0 AND close_price IS NOT NULL)
SELECT 'gainers' AS board, (row_number() OVER (ORDER BY change_percent DESC, ticker))::INT AS place, *
FROM moves QUALIFY place <= 10
UNION ALL
SELECT 'losers', (row_number() OVER (ORDER BY change_percent, ticker))::INT AS place, * FROM moves QUALIFY place <= 10
