-- The last valid batch reading per poll, ticker and source.
WITH batches AS MATERIALIZED (SELECT * FROM {{responses}} WHERE kind = 'batch' AND doc IS NOT NULL),
raw(poll_time, source, payload_id, item, ticker, p, o, h, l, d, dp, v, cap, pe) AS (
    SELECT poll_time, source, payload_id, 0, ticker,
           doc -> '$.c', doc -> '$.o', doc -> '$.h', doc -> '$.l', doc -> '$.d', doc -> '$.dp', doc -> '$.v', NULL, NULL
    FROM batches WHERE source = 'flatfeed'
    UNION ALL
    SELECT poll_time, source, payload_id, TRY_CAST(key AS INT), value ->> '$.symbol', value -> '$.price', value -> '$.open',
           value -> '$.dayHigh', value -> '$.dayLow', value -> '$.change', value -> '$.changesPercentage',
           value -> '$.volume', value -> '$.marketCap', value -> '$.pe'
    FROM batches, json_each(doc) WHERE source = 'listfeed' AND json_type(doc) = 'ARRAY'
    UNION ALL
    SELECT poll_time, source, payload_id, TRY_CAST(key AS INT), value ->> '$.symbol', value -> '$.close', value -> '$.open',
           value -> '$.high', value -> '$.low', NULL, NULL, value -> '$.volume', NULL, NULL
    FROM batches, json_each(doc, '$.data') WHERE source = 'eodfeed' AND json_type(doc, '$.data') = 'ARRAY')
SELECT poll_time, ticker, source, list_position(['listfeed', 'flatfeed', 'eodfeed'], source) AS preference,
       number(p) AS price, number(o) AS open, number(h) AS high, number(l) AS low, number(d) AS change,
       number(dp) AS change_pct, trunc(coalesce(number(v), 0))::BIGINT AS volume,
       number(cap) AS market_cap, number(pe) AS pe_ratio
FROM raw WHERE price != 0 AND ticker != ''
QUALIFY row_number() OVER (PARTITION BY poll_time, ticker, source ORDER BY payload_id DESC, item DESC) = 1
