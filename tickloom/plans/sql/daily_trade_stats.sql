SELECT account_id, time::DATE AS trade_date, count(*) AS trade_count,
       sum(coalesce(current_price * trunc(qty), 0)) AS total_volume
FROM (SELECT DISTINCT * FROM trades) GROUP BY ALL
