-- Every valid quote reading, superseded retries included.
WITH quotes AS MATERIALIZED (SELECT * FROM {{responses}} WHERE kind = 'quote' AND doc IS NOT NULL),
series AS (
    SELECT poll_time, ticker, source, payload_id, doc AS e FROM quotes WHERE source = 'seriesfeed' AND ticker IS NOT NULL
    UNION ALL
    SELECT poll_time, m.key, source, payload_id, m.value FROM quotes, json_each(doc) m
    WHERE source = 'seriesfeed' AND ticker IS NULL AND json_type(doc) = 'OBJECT' AND (m.value ->> '$.status') = 'ok'),
keyed AS (
    SELECT poll_time, ticker, source, payload_id, arg_max(m.value, m.key) AS e
    FROM quotes, json_each(doc, '$."Time Series (15min)"') m
    WHERE source = 'keyedfeed' AND NOT json_exists(doc, '$.Note') AND NOT json_exists(doc, '$.Information')
    GROUP BY ALL),
raw(poll_time, ticker, source, payload_id, p, o, h, l, d, dp, v) AS (
    SELECT poll_time, ticker, source, payload_id,
           doc -> '$.c', doc -> '$.o', doc -> '$.h', doc -> '$.l', doc -> '$.d', doc -> '$.dp', doc -> '$.v'
    FROM quotes WHERE source = 'flatfeed'
    UNION ALL
    SELECT poll_time, ticker, source, payload_id, e -> '$.values[0].close', e -> '$.values[0].open',
           e -> '$.values[0].high', e -> '$.values[0].low', NULL, NULL, e -> '$.values[0].volume'
    FROM series WHERE json_exists(e, '$.values[0]')
    UNION ALL
    SELECT poll_time, ticker, source, payload_id, e -> '$.price', e -> '$.open', e -> '$.high', e -> '$.low',
           e -> '$.change', e -> '$.percent_change', e -> '$.volume'
    FROM series WHERE NOT json_exists(e, '$.values[0]')
    UNION ALL
    SELECT poll_time, ticker, source, payload_id, doc -> '$[0].price', NULL, NULL, NULL, NULL, NULL, doc -> '$[0].volume'
    FROM quotes WHERE source = 'listfeed'
    UNION ALL
    SELECT poll_time, m.key, source, payload_id, m.value, NULL, NULL, NULL, NULL, NULL, NULL
    FROM quotes, json_each(doc, '$.prices') m WHERE source = 'mapfeed' AND json_type(doc, '$.prices') = 'OBJECT'
    UNION ALL
    SELECT poll_time, ticker, source, payload_id, doc -> '$.data[0].close', doc -> '$.data[0].open',
           doc -> '$.data[0].high', doc -> '$.data[0].low', NULL, NULL, doc -> '$.data[0].volume'
    FROM quotes WHERE source = 'eodfeed'
    UNION ALL
    SELECT poll_time, ticker, source, payload_id, e -> '$."4. close"', e -> '$."1. open"', e -> '$."2. high"',
           e -> '$."3. low"', NULL, NULL, e -> '$."5. volume"'
    FROM keyed),
priced AS (SELECT *, number(p) AS price, if(source IN ('flatfeed', 'seriesfeed'), NULL, price) AS stand_in FROM raw)
SELECT poll_time, ticker, source, payload_id, price,
       coalesce(number(o), stand_in) AS open, coalesce(number(h), stand_in) AS high,
       coalesce(number(l), stand_in) AS low, number(d) AS change, number(dp) AS change_pct,
       trunc(coalesce(number(v), 0))::BIGINT AS volume
FROM priced WHERE price != 0 AND ticker != ''
