SELECT account_id, (row_number() OVER (PARTITION BY account_id ORDER BY time DESC, trade_id DESC))::INT AS place, trade_id,
       ticker, upper(side) AS side, qty AS quantity, current_price AS price, qty * current_price AS trade_value,
       0.5::DOUBLE AS fees, time AS executed_at, coalesce(source, 'autotrading') AS source
FROM {{known_trades}} QUALIFY place <= 20
