SELECT order_id, account_id, ticker, if(rejected, 'REJECTED', o.status) AS status,
       if(rejected, 'Symbol in exclusion list', NULL) AS rejection_reason,
       coalesce(o.status = 'PENDING' AND NOT rejected, false) AS to_submit
FROM (SELECT *, coalesce(status = 'PENDING' AND list_contains(excluded_tickers, ticker), false) AS rejected
      FROM manual_orders LEFT JOIN account_settings USING (account_id)) o
