-- The bars in history responses, with their place in the response.
WITH history AS MATERIALIZED (SELECT * FROM {{responses}} WHERE kind = 'history' AND ticker IS NOT NULL AND doc IS NOT NULL),
parallel_arrays AS (
    SELECT payload_id, source, ticker, generate_subscripts(doc -> '$.t[*]', 1) AS item, unnest(doc -> '$.t[*]') AS t,
           unnest(doc -> '$.o[*]') AS o, unnest(doc -> '$.h[*]') AS h, unnest(doc -> '$.l[*]') AS l,
           unnest(doc -> '$.c[*]') AS c, unnest(doc -> '$.v[*]') AS v
    FROM history WHERE source = 'flatfeed' AND (doc ->> '$.s') = 'ok'),
elements AS (
    SELECT payload_id, source, ticker, generate_subscripts(items, 1) AS item, unnest(items) AS e
    FROM (SELECT *, if(source = 'listfeed', (doc -> '$[*]'), (doc -> '$.values[*]')) AS items FROM history)
    WHERE source = 'listfeed' OR (source = 'seriesfeed' AND (doc ->> '$.status') IS DISTINCT FROM 'error')),
complete(payload_id, source, ticker, item, time, o, h, l, c, v) AS (
    SELECT payload_id, source, ticker, item,
           try_strptime(if(source = 'listfeed', e ->> '$.date', e ->> '$.datetime'), '%Y-%m-%d %H:%M:%S'),
           e -> '$.open', e -> '$.high', e -> '$.low', e -> '$.close',
           if(coalesce(e ->> '$.volume', '') = '', '0'::JSON, (e -> '$.volume'))
    FROM elements
    UNION ALL
    SELECT payload_id, source, ticker, 0, try_strptime(key, '%Y-%m-%d'),
           if(json_exists(value, '$."1. open"'), (value -> '$."1. open"'), '0'::JSON),
           if(json_exists(value, '$."2. high"'), (value -> '$."2. high"'), '0'::JSON),
           if(json_exists(value, '$."3. low"'), (value -> '$."3. low"'), '0'::JSON),
           if(json_exists(value, '$."4. close"'), (value -> '$."4. close"'), '0'::JSON),
           if(json_exists(value, '$."6. volume"'), (value -> '$."6. volume"'), '0'::JSON)
    FROM history, json_each(doc, '$."Time Series (Daily)"')
    WHERE source = 'keyedfeed' AND type = 'OBJECT'
      AND NOT json_exists(doc, '$.Note') AND NOT json_exists(doc, '$.Information')),
raw AS (
    SELECT * REPLACE (time::TIMESTAMPTZ AS time) FROM complete
    UNION ALL
    SELECT payload_id, source, ticker, item, TRY(to_timestamp(number(t))), o, h, l, c, v FROM parallel_arrays)
SELECT payload_id, source, ticker, time, number(o) AS open, number(h) AS high, number(l) AS low, number(c) AS close,
       trunc(number(v))::BIGINT AS volume, item
FROM raw
WHERE time BETWEEN $as_of - INTERVAL 60 DAY AND $as_of
  AND (source = 'flatfeed' OR open + high + low + close + volume IS NOT NULL)
