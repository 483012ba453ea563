-- The part of the walk-forward report that does not depend on the models.
WITH labelled AS (
    SELECT time, close, [lead(close, 1) OVER w, lead(close, 2) OVER w, lead(close, 4) OVER w] AS targets
    FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY time))
SELECT time::DATE AS test_date, horizon, count(*) AS row_count, avg(abs(target - close)) AS baseline_mae
FROM (SELECT *, unnest([15, 30, 60]) AS horizon, unnest(targets) AS target FROM labelled)
WHERE time::DATE BETWEEN '2024-03-04' AND '2024-03-08' AND time > date_trunc('day', time) + INTERVAL 9 HOUR
  AND close + target IS NOT NULL
GROUP BY ALL
