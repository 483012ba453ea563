-- The part of the per-ticker models' report that does not depend on the models.
WITH labelled AS (
    SELECT ticker, time, close, [lead(close, 1) OVER w, lead(close, 2) OVER w, lead(close, 4) OVER w] AS targets
    FROM bars
    WHERE time BETWEEN $as_of - INTERVAL 30 DAY AND $as_of WINDOW w AS (PARTITION BY ticker ORDER BY time)
    QUALIFY list_count(targets) = 3),
holdout AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS n FROM labelled
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY time DESC) <= n // 5 AND n >= 100),
covered AS (SELECT ticker FROM {{training_coverage}} WHERE row_count >= 150),
measured AS (
    SELECT ticker, horizon, n AS row_count, avg(abs(target - close)) AS baseline_mae
    FROM (SELECT *, unnest([15, 30, 60]) AS horizon, unnest(targets) AS target FROM holdout)
    WHERE ticker IN (FROM covered) GROUP BY ALL)
SELECT ticker, horizon,
       CASE WHEN ticker NOT IN (FROM covered) THEN 'insufficient_data'
            WHEN row_count IS NULL THEN 'insufficient_clean_data' ELSE 'success' END AS status,
       row_count, baseline_mae
FROM (SELECT ticker, unnest([15, 30, 60]) AS horizon FROM {{training_queue}}) LEFT JOIN measured USING (ticker, horizon)
