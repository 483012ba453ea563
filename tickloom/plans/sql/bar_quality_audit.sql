WITH judged AS (
    SELECT ticker, time, timezone('America/New_York', time)::DATE AS local_date,
           CASE WHEN coalesce(isnan(open) OR isnan(high) OR isnan(low) OR isnan(close), true) THEN 'missing'
                WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'nonpositive'
                WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'range' ELSE 'sound' END AS fault
    FROM bars),
slots AS (
    SELECT local_date, n, opens + to_minutes(15 * n) AS starts, starts + INTERVAL 15 MINUTE AS ends
    FROM {{trading_hours}}, range(26) numbers(n)),
filled AS (SELECT DISTINCT ticker, time_bucket(INTERVAL 15 MINUTE, time) AS starts FROM judged WHERE fault = 'sound'),
expected AS (
    SELECT s.ticker, local_date, f.ticker IS NULL AS empty,
           count(f.ticker) OVER (PARTITION BY s.ticker, local_date ORDER BY n) AS stretch
    FROM (SELECT ticker, min(time) AS earliest, max(time) AS latest FROM bars GROUP BY ticker) s
    JOIN slots ON ends > earliest AND slots.starts <= latest
    LEFT JOIN filled f ON f.ticker = s.ticker AND f.starts = slots.starts),
gaps AS (
    SELECT ticker, local_date, sum(size) AS expected_slots, sum(empties) AS empty_slots, max(empties) AS longest_gap
    FROM (SELECT ticker, local_date, stretch, count(*) AS size, count_if(empty) AS empties FROM expected GROUP BY ALL)
    GROUP BY ALL)
SELECT ticker, local_date, count(fault) AS bar_count, count(*) FILTER (fault = 'missing') AS missing_price,
       count(*) FILTER (fault = 'nonpositive') AS nonpositive_price, count(*) FILTER (fault = 'range') AS out_of_range,
       coalesce(max(expected_slots), 0)::INT AS expected_slots, coalesce(max(empty_slots), 0)::INT AS empty_slots,
       coalesce(max(longest_gap), 0)::INT AS longest_gap
FROM judged FULL JOIN gaps USING (ticker, local_date) GROUP BY ticker, local_date
