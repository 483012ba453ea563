WITH final AS (
    SELECT account_id, e ->> '$.id' AS broker_order_id, e ->> '$.symbol' AS ticker, e ->> '$.side' AS side,
           trunc(coalesce(number(e -> '$.filled_qty'), 0))::BIGINT AS quantity,
           coalesce(number(e -> '$.filled_avg_price'), 0) AS price,
           TRY_CAST(e ->> '$.filled_at' AS TIMESTAMPTZ) AS filled_at, e ->> '$.status' AS status, e ->> '$.type' AS order_type
    FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS item, unnest(items) AS e FROM {{broker_lists}})
    WHERE kind = 'orders' AND broker_order_id != ''
    QUALIFY row_number() OVER (PARTITION BY account_id, broker_order_id ORDER BY poll_time DESC, payload_id DESC, item DESC) = 1)
SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY filled_at DESC NULLS LAST, broker_order_id))::INT AS place,
       * EXCLUDE (account_id)
FROM final QUALIFY place <= 50
