WITH newest AS (
    FROM {{broker_lists}} WHERE kind = 'positions' AND poll_time <= $as_of
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY poll_time DESC, payload_id DESC) = 1)
SELECT account_id, item::INT AS item_no, e ->> '$.symbol' AS ticker, coalesce(e ->> '$.side', 'long') AS side,
       trunc(coalesce(number(e -> '$.qty'), 0))::BIGINT AS quantity,
       coalesce(number(e -> '$.avg_entry_price'), 0) AS entry_price,
       coalesce(number(e -> '$.current_price'), 0) AS current_price,
       coalesce(number(e -> '$.market_value'), 0) AS market_value, coalesce(number(e -> '$.cost_basis'), 0) AS cost_basis,
       coalesce(number(e -> '$.unrealized_pl'), 0) AS unrealized_pnl,
       coalesce(number(e -> '$.unrealized_plpc'), 0) * 100 AS unrealized_pnl_percent
FROM (SELECT account_id, generate_subscripts(items, 1) AS item, unnest(items) AS e FROM newest) WHERE ticker != ''
