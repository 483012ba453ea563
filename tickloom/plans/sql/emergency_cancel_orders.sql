SELECT order_id, account_id, if(canceled, 'CANCELED', status) AS status, if(canceled, $as_of, NULL) AS canceled_at,
       if(canceled, 'Emergency action', NULL) AS cancel_reason
FROM (SELECT *, action = 'CANCEL_ALL_ORDERS' AND status IN ('PENDING', 'SUBMITTED') AS canceled
      FROM manual_orders LEFT JOIN {{confirmed_actions}} USING (account_id))
