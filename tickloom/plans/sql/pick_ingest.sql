WITH located AS (
    SELECT payload_id, poll_time, regexp_extract_all(trimmed, '(?s)\[[\s\pZ]*\{.*?\}[\s\pZ]*\]') AS found,
           list_transform(found, lambda text: length(text)) AS lengths,
           CASE WHEN trimmed LIKE '[%]' THEN trimmed
                WHEN len(found) > 0 THEN found[list_position(lengths, list_max(lengths))]
                ELSE regexp_extract(trimmed, '(?s)\[.*\]') END AS chosen
    FROM {{replies}} WHERE kind = 'picks'),
elements AS (
    SELECT payload_id, poll_time, generate_subscripts(items, 1) AS item, unnest(items) AS e
    FROM (SELECT *, if(json_valid(chosen), chosen, '[]') -> '$[*]' AS items FROM located)),
fields AS (
    SELECT payload_id, poll_time, item,
           upper(regexp_replace(coalesce(nullif(e ->> '$.ticker', ''), e ->> '$.symbol'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS ticker,
           coalesce(number(e -> '$.expected_gain'), number(e -> '$.gain'), number(e -> '$.expected_return')) AS gain,
           number(e -> '$.sentiment') AS mood,
           regexp_replace(coalesce(nullif(e ->> '$.reason', ''), e ->> '$.explanation', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS why,
           regexp_extract_all(why, '[^\s\v\x{85}\pZ]+') AS words
    FROM elements WHERE json_type(e, if((e ->> '$.ticker') != '', '$.ticker', '$.symbol')) = 'VARCHAR')
SELECT payload_id, (row_number() OVER (PARTITION BY payload_id ORDER BY item))::INT AS item_no, poll_time AS time, ticker,
       round(gain::VARCHAR::DECIMAL(18, 10), 2)::DOUBLE AS expected_gain,
       round(mood::VARCHAR::DECIMAL(18, 10), 2)::DOUBLE AS sentiment,
       if(len(words) > 50, array_to_string(words[:50], ' '), why) AS reason
FROM fields
WHERE regexp_full_match(ticker, '[\pL\pN]{1,6}') AND gain BETWEEN -50 AND 200 AND mood BETWEEN 0 AND 1
QUALIFY item_no <= 10
