SELECT ticker, number(doc -> '$.marketCap') AS market_cap, number(doc -> '$.trailingPE') AS pe_ratio,
       number(doc -> '$.pegRatio') AS peg_ratio, number(doc -> '$.priceToBook') AS price_to_book,
       number(doc -> '$.revenueGrowth') AS revenue_growth, number(doc -> '$.profitMargins') AS profit_margin,
       number(doc -> '$.operatingMargins') AS operating_margin, number(doc -> '$.returnOnEquity') AS return_on_equity,
       number(doc -> '$.debtToEquity') AS debt_to_equity, number(doc -> '$.currentRatio') AS current_ratio,
       number(doc -> '$.beta') AS beta, number(doc -> '$.fiftyTwoWeekHigh') AS fifty_two_week_high,
       number(doc -> '$.fiftyTwoWeekLow') AS fifty_two_week_low, number(doc -> '$.dividendYield') AS dividend_yield,
       doc ->> '$.sector' AS sector, doc ->> '$.industry' AS industry
FROM (SELECT ticker, CASE WHEN json_valid(info) THEN info::JSON END AS doc FROM companies)
