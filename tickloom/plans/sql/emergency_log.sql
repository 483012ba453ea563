WITH requests AS (
    SELECT account_id, enabled, emergency_stop,
           if(json_type(doc, '$.action') = 'VARCHAR', doc ->> '$.action', NULL) AS action,
           if(json_type(doc, '$.reason') = 'VARCHAR', doc ->> '$.reason', 'No reason provided') AS reason
    FROM (SELECT *, CASE WHEN json_valid(emergency_action) THEN emergency_action::JSON END AS doc FROM account_settings)
    WHERE (doc -> '$.confirmed')::VARCHAR = 'true'),
affected AS (
    SELECT account_id FROM {{emergency_liquidation}}
    UNION ALL
    SELECT account_id FROM {{emergency_cancel_orders}} WHERE canceled_at IS NOT NULL)
SELECT account_id, $as_of AS logged_at, action, reason,
       if(action IN ('STOP_ALL_TRADING', 'CANCEL_ALL_ORDERS', 'CLOSE_ALL_POSITIONS'), 'success', 'unknown_action') AS status,
       (SELECT count(*) FROM affected a WHERE a.account_id = r.account_id) AS order_count,
       if(action = 'STOP_ALL_TRADING', false, enabled) AS enabled,
       if(action = 'STOP_ALL_TRADING', true, emergency_stop) AS emergency_stop
FROM requests r
