WITH times AS (
    SELECT time, count(*) AS bar_count, timezone('America/New_York', time)::DATE AS local_date FROM bars GROUP BY time)
SELECT t.*, today.opens IS NOT NULL AS trading_day,
       if(time BETWEEN today.opens AND today.closes, 'OPEN', 'CLOSED') AS market_session,
       if(market_session = 'OPEN', NULL, upcoming.opens) AS next_open
FROM times t
LEFT JOIN {{trading_hours}} today ON today.local_date = t.local_date
ASOF LEFT JOIN {{trading_hours}} upcoming ON t.time < upcoming.opens
