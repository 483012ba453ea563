WITH readings AS MATERIALIZED (SELECT * FROM {{source_deviation}}),
tallies AS (
    SELECT source, poll_time, count(*) AS compared, count_if(round(abs(delta_pct), 9) > 0.005) AS strayed
    FROM readings WHERE source_count >= 3 GROUP BY ALL),
downgrades AS (
    SELECT now.source, now.poll_time, true AS downgraded
    FROM (SELECT DISTINCT source, poll_time FROM readings) now
    JOIN tallies past ON past.source = now.source
     AND past.poll_time >= now.poll_time - INTERVAL 24 HOUR AND past.poll_time < now.poll_time
    GROUP BY now.source, now.poll_time HAVING sum(strayed) >= 2 AND 4 * sum(strayed) > sum(compared))
SELECT poll_time, ticker, any_value(median_price) AS median_price,
       coalesce(string_agg(source, ',' ORDER BY source) FILTER (downgraded), '') AS excluded_sources,
       (count(*) FILTER (downgraded IS NULL))::INT AS trusted_count,
       median(price) FILTER (downgraded IS NULL) AS trusted_price
FROM readings LEFT JOIN downgrades USING (source, poll_time) GROUP BY poll_time, ticker
