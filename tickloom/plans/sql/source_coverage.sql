WITH batches AS MATERIALIZED (SELECT * FROM {{responses}} WHERE kind = 'batch'),
covered AS MATERIALIZED (SELECT * FROM {{batch_readings}} WHERE ticker IN {{watched_tickers}}),
cells AS (SELECT DISTINCT poll_time, unnest(['flatfeed', 'listfeed', 'eodfeed', 'any']) AS source FROM batches),
counts AS (
    SELECT *, (SELECT count(*) FROM {{watched_tickers}}) AS universe_size,
           (SELECT count(DISTINCT ticker) FROM covered r
            WHERE r.poll_time = c.poll_time AND c.source IN (r.source, 'any')) AS tickers_with_data,
           (SELECT count(*) FROM batches b
            WHERE b.poll_time = c.poll_time AND c.source IN (b.source, 'any') AND doc IS NULL) AS error_count
    FROM cells c)
SELECT *, if(universe_size = 0, 0, 100 * tickers_with_data / universe_size) AS coverage_pct FROM counts
