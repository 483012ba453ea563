WITH ranges AS (
    SELECT ticker, range_no::INT AS range_no, $as_of - to_days(65 - 5 * range_no::INT) AS range_start,
           range_start + INTERVAL 5 DAY AS range_end
    FROM (SELECT ticker, unnest(generate_series(1, 12)) AS range_no FROM {{backfill_scan}}))
SELECT r.*, count(b.time) AS stored_bars
FROM ranges r LEFT JOIN bars b ON b.ticker = r.ticker AND b.time >= range_start AND b.time < range_end
GROUP BY ALL
