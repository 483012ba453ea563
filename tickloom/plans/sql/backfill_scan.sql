WITH sparse AS (
    SELECT t.ticker, count(b.time) AS row_count
    FROM (SELECT ticker FROM bars UNION {{watched_tickers}}) t
    LEFT JOIN bars b ON b.ticker = t.ticker AND b.time BETWEEN $as_of - INTERVAL 14 DAY AND $as_of
    GROUP BY ALL HAVING row_count < 150)
SELECT *, row_number() OVER (ORDER BY row_count, ticker) AS place, place <= 5 AS triggered,
       greatest(5 - count(*) OVER (), 0)::INT AS remaining_budget
FROM sparse
