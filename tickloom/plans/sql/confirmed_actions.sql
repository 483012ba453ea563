SELECT account_id, doc ->> '$.action' AS action
FROM (SELECT account_id, CASE WHEN json_valid(emergency_action) THEN emergency_action::JSON END AS doc FROM account_settings)
WHERE (doc -> '$.confirmed')::VARCHAR = 'true'
