WITH watched AS {{watched_tickers}},
held AS (SELECT ticker FROM {{holdings}}),
advised AS (SELECT ticker FROM signals WHERE time <= $as_of)
SELECT ticker, ticker IN (FROM watched) AS watched, ticker IN (FROM held) AS held, ticker IN (FROM advised) AS advised
FROM (FROM watched UNION FROM held UNION FROM advised) WHERE ticker != ''
