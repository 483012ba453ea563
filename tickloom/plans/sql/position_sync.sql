WITH writes AS (
    SELECT account_id, ticker, qty::BIGINT AS qty, avg_entry_price AS avg_price, side, time AS updated_at,
           'stored' AS origin, 0 AS payload_id, 0 AS item
    FROM position_history
    UNION ALL
    SELECT account_id, e ->> '$.symbol', trunc(number(e -> '$.qty'))::BIGINT, number(e -> '$.avg_entry_price'),
           e ->> '$.side', poll_time, 'payload', payload_id, item
    FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS item, unnest(items) AS e FROM {{broker_lists}})
    WHERE kind = 'positions' AND (e ->> '$.symbol') != '')
SELECT account_id, ticker, qty, avg_price, coalesce(side, 'long') AS side, updated_at, origin FROM writes
QUALIFY row_number() OVER (PARTITION BY account_id, ticker ORDER BY updated_at DESC, origin, payload_id DESC, item DESC) = 1
