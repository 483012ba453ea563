WITH context AS (
    SELECT ticker, trade_date AS context_date, sma_20, sma_50, sma_200, rsi, macd, macd_signal, bb_upper, bb_lower,
           volume_ratio, pe_ratio, market_cap, beta, coalesce(articles, 0)::INT AS news_count,
           0.5::DOUBLE AS news_sentiment_avg
    FROM {{daily_indicators}}
    LEFT JOIN {{company_fundamentals}} USING (ticker)
    LEFT JOIN (SELECT ticker, count(*) AS articles FROM {{company_news}} GROUP BY ticker) USING (ticker))
SELECT b.ticker, b.time, c.* EXCLUDE (ticker)
FROM bars b ASOF LEFT JOIN context c ON c.ticker = b.ticker AND c.context_date < b.time::DATE
