WITH offered AS (
    SELECT ticker, source, if(sum(record_count) > 0, 'ok', arg_max(status, payload_id)) AS status,
           sum(record_count)::BIGINT AS offered
    FROM {{response_outcomes}} WHERE kind = 'history' AND ticker IS NOT NULL GROUP BY ticker, source),
taken AS (SELECT ticker, origin AS source, count(*) AS n FROM {{history_backfill}} GROUP BY ALL)
SELECT offered.*, coalesce(n, 0) AS inserted FROM offered LEFT JOIN taken USING (ticker, source)
UNION ALL
SELECT ticker, '*', 'failed_all', 0, 0 FROM offered GROUP BY ticker HAVING sum(offered.offered) = 0
