WITH sized AS (
    SELECT account_id, ticker, coalesce(nullif(sector, ''), 'unknown') AS sector, coalesce(abs(market_value), 0) AS size,
           nullif(sum(size) OVER (PARTITION BY account_id), 0) AS total
    FROM {{holdings}} LEFT JOIN {{company_fundamentals}} USING (ticker))
SELECT account_id, sector, count(*) AS position_count, sum(size) AS exposure, sum(size) / max(total) AS weight,
       first(ticker ORDER BY size DESC, ticker) AS largest_ticker, max(size) / max(total) AS largest_weight
FROM sized GROUP BY account_id, sector
