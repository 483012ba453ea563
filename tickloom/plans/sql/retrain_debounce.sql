WITH RECURSIVE batches AS (
    SELECT time AS batch_time, count(*) AS signal_count, row_number() OVER (ORDER BY time) AS n
    FROM signals WHERE feed IN ('sentiment', 'picks') GROUP BY time),
walk AS (
    SELECT *, batch_time AS last_accepted FROM batches WHERE n = 1
    UNION ALL
    SELECT b.*, if(b.batch_time >= last_accepted + INTERVAL 30 MINUTE, b.batch_time, last_accepted)
    FROM walk JOIN batches b ON b.n = walk.n + 1)
SELECT batch_time, signal_count, batch_time = last_accepted AS accepted, last_accepted FROM walk
