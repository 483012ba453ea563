-- The broker responses that are a JSON array for a known account.
SELECT kind, account_id, poll_time, payload_id, doc -> '$[*]' AS items
FROM {{responses}} WHERE account_id IS NOT NULL AND json_type(doc) = 'ARRAY'
