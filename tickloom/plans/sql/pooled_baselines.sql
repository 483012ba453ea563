-- The part of the pooled models' report that does not depend on the model.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY time DESC) AS age, count(*) OVER (PARTITION BY ticker) // 5 AS held
    FROM {{training_set}})
SELECT horizon, split, count(*) AS row_count, avg(abs(target - close)) AS baseline_mae
FROM (SELECT close, CASE WHEN age <= held THEN 'holdout' WHEN age > held + 4 THEN 'train' END AS split,
             unnest([15, 30, 60]) AS horizon, unnest([target_15, target_30, target_60]) AS target FROM numbered)
WHERE split IS NOT NULL AND close IS NOT NULL AND (SELECT count(*) FROM numbered) >= 100 GROUP BY ALL
