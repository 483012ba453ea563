WITH located AS (
    SELECT payload_id, poll_time, if(json_valid(content), content, regexp_extract(content, '(?s)\[.*\]')) AS chosen
    FROM {{replies}} WHERE kind = 'sentiment'),
elements AS (
    SELECT payload_id, poll_time, generate_subscripts(items, 1) AS item, unnest(items) AS e
    FROM (SELECT *, if(json_valid(chosen), chosen, '[]') -> '$[*]' AS items FROM located)),
fields AS (
    SELECT payload_id, poll_time, item, coalesce(nullif(e ->> '$.ticker', ''), e ->> '$.symbol') AS symbol,
           number(e -> '$.sentiment') AS mood,
           coalesce(nullif(e ->> '$.explanation_de', ''), e ->> '$.explanation', '') AS why,
           regexp_extract_all(why, '[^\s\v\x{85}\pZ]+') AS words
    FROM elements WHERE json_type(e, if((e ->> '$.ticker') != '', '$.ticker', '$.symbol')) = 'VARCHAR')
SELECT payload_id, (row_number() OVER (PARTITION BY payload_id ORDER BY item))::INT AS item_no, poll_time AS time,
       upper(symbol) AS ticker, round(mood::VARCHAR::DECIMAL(18, 10), 2)::DOUBLE AS sentiment,
       if(len(words) > 60, array_to_string(words[:60], ' '), why) AS explanation
FROM fields WHERE length(symbol) BETWEEN 1 AND 6 AND mood IS NOT NULL
QUALIFY item_no <= 10
