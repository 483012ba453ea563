WITH runs AS (
    SELECT run_id, max(time) AS run_time, (row_number() OVER (ORDER BY max(time) DESC, run_id DESC))::INT AS place,
           count(*) OVER () AS total_runs
    FROM training_runs GROUP BY run_id)
SELECT run_id, horizon, place, run_time, count(*) FILTER (status = 'success') AS model_count,
       avg(mae) FILTER (status = 'success') AS mean_mae, avg(mape) FILTER (status = 'success') AS mean_mape,
       avg(r2) FILTER (status = 'success') AS mean_r2, total_runs
FROM training_runs JOIN runs USING (run_id) WHERE place <= 10 GROUP BY ALL
