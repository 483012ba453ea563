SELECT DISTINCT ticker FROM (SELECT unnest(watchlist) AS ticker FROM account_settings) WHERE ticker != ''
