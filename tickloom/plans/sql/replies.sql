-- The text of advisor replies, as sent and without the white space around it.
SELECT *, doc ->> '$.choices[0].message.content' AS content,
       regexp_replace(content, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS trimmed
FROM {{responses}}
