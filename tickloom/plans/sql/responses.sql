-- Each response once, with its body as JSON if the call succeeded and the body is valid.
SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS doc
FROM (SELECT DISTINCT * FROM payloads)
