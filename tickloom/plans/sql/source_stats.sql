WITH counting AS MATERIALIZED {{counting_readings}},
asked AS (SELECT DISTINCT poll_time, ticker FROM payloads WHERE kind = 'quote'),
failures AS (SELECT poll_time, count(ticker) AS failed FROM asked ANTI JOIN counting USING (poll_time, ticker) GROUP BY ALL)
SELECT poll_time,
       count(*) FILTER (source = 'flatfeed') AS flatfeed, count(*) FILTER (source = 'seriesfeed') AS seriesfeed,
       count(*) FILTER (source = 'listfeed') AS listfeed, count(*) FILTER (source = 'mapfeed') AS mapfeed,
       count(*) FILTER (source = 'eodfeed') AS eodfeed, count(*) FILTER (source = 'keyedfeed') AS keyedfeed,
       count(DISTINCT ticker) AS served, coalesce(max(failures.failed), 0) AS failed
FROM (SELECT DISTINCT poll_time FROM asked) LEFT JOIN counting USING (poll_time) LEFT JOIN failures USING (poll_time)
GROUP BY poll_time
