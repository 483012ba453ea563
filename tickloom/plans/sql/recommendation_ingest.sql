WITH lists AS (
    SELECT payload_id, poll_time,
           (CASE WHEN json_type(doc) = 'ARRAY' THEN body WHEN json_valid(content) THEN content END) -> '$[*]' AS items
    FROM {{replies}} WHERE kind = 'recommendations')
SELECT payload_id, item::INT AS item_no, poll_time AS time, e ->> '$.ticker' AS ticker,
       number(e -> '$.score') AS score, e ->> '$.reason' AS reason
FROM (SELECT payload_id, poll_time, generate_subscripts(items, 1) AS item, unnest(items) AS e FROM lists)
WHERE json_type(e, '$.ticker') = 'VARCHAR'
