SELECT * EXCLUDE (decision),
       (row_number() OVER (PARTITION BY account_id, run_time::DATE ORDER BY run_time, ticker))::INT AS order_no
FROM {{auto_trade_run}} WHERE decision = 'accepted'
