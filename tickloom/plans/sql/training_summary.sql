WITH runs AS (
    SELECT run_id, count(DISTINCT ticker) AS total_tickers,
           count(DISTINCT ticker) FILTER (status = 'success') AS completed_tickers,
           count(*) FILTER (status = 'success') AS completed_models, count(*) FILTER (status = 'failed') AS error_count,
           (100 * completed_models // (3 * total_tickers))::INT AS progress_percent
    FROM training_runs GROUP BY run_id),
tickers AS (
    SELECT run_id, ticker, count(*) FILTER (status = 'success') AS models_trained,
           CASE WHEN models_trained >= 3 THEN 'success' WHEN models_trained > 0 THEN 'partial_success' ELSE 'failed' END AS ticker_status
    FROM training_runs GROUP BY run_id, ticker)
SELECT * FROM tickers JOIN runs USING (run_id)
