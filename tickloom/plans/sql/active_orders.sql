SELECT order_id, account_id, ticker, side, quantity, coalesce(filled_qty, 0) AS filled_qty, status,
       coalesce(submitted_at, filled_at, created_at) AS updated_at, quantity * price AS estimated_value, 0.5::DOUBLE AS fees
FROM manual_orders LEFT JOIN {{latest_closes}} USING (ticker) WHERE status IN ('PENDING', 'SUBMITTED', 'PARTIALLY_FILLED')
