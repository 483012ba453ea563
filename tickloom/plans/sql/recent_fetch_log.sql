WITH outcomes AS MATERIALIZED {{response_outcomes}},
served AS (
    SELECT 'quote' AS kind, poll_time, ticker FROM {{valid_readings}}
    UNION SELECT kind, poll_time, ticker FROM outcomes WHERE kind = 'history' AND status = 'ok'),
entries AS (
    FROM outcomes
    UNION ALL BY NAME
    SELECT DISTINCT kind, poll_time, ticker, 'failed_all' AS status, 0 AS record_count
    FROM outcomes ANTI JOIN served USING (kind, poll_time, ticker) WHERE ticker IS NOT NULL)
SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY poll_time DESC, payload_id DESC NULLS LAST, ticker))::INT AS place
FROM entries QUALIFY place <= if(kind = 'quote', 400, 300)
