-- The columns that summarise each ticker's document.
SELECT ticker, count(*) AS data_points, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_max(close, trade_date) AS last_close, max(sector) AS sector, coalesce(max(articles), 0)::INT AS news_count
FROM (SELECT DISTINCT * FROM daily_bars WHERE NOT isnan(close))
LEFT JOIN {{company_fundamentals}} USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS articles FROM {{company_news}} GROUP BY ticker) USING (ticker)
GROUP BY ticker
