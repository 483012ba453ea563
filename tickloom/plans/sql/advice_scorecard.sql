WITH closes AS (SELECT ticker, time, close FROM bars WHERE close > 0),
judged AS (
    SELECT feed, date_trunc('week', s.time)::DATE AS week_start,
           CASE feed WHEN 'picks' THEN expected_gain WHEN 'sentiment' THEN sentiment ELSE score END AS advised,
           if(e.time > s.time, (e.close - b.close) / b.close, NULL) AS gain, advised IS NOT NULL AND gain IS NOT NULL AS paired
    FROM (SELECT *, time + INTERVAL 168 HOUR AS later FROM signals) s
    ASOF LEFT JOIN closes b ON b.ticker = s.ticker AND b.time <= s.time
    ASOF LEFT JOIN closes e ON e.ticker = s.ticker AND e.time <= later
    WHERE feed IN ('picks', 'sentiment', 'recommendations') AND later <= $as_of),
ranked AS (
    SELECT *, rank() OVER by_advice + count(*) OVER by_advice AS advice_rank, rank() OVER by_gain + count(*) OVER by_gain AS gain_rank
    FROM judged
    WINDOW by_advice AS (PARTITION BY feed, week_start, paired ORDER BY advised),
           by_gain AS (PARTITION BY feed, week_start, paired ORDER BY gain))
SELECT feed, week_start, count(*) AS signal_count, count(gain) AS judged_count, avg(gain) AS mean_return,
       avg((gain > 0)::INT) AS rise_rate, nullif(corr(advice_rank, gain_rank) FILTER (paired), 'NaN'::DOUBLE) AS rank_correlation
FROM ranked GROUP BY feed, week_start
