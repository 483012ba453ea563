WITH days AS (
    SELECT *, row_number() OVER by_date AS n, coalesce(close - lag(close) OVER by_date, 0) AS move
    FROM (SELECT DISTINCT ticker, trade_date, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
                          if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close, volume FROM daily_bars)
    WINDOW by_date AS (PARTITION BY ticker ORDER BY trade_date)),
lines AS (
    SELECT a.ticker, a.n, weighted_avg(b.close, pow(11 / 13, a.n - b.n)) - weighted_avg(b.close, pow(25 / 27, a.n - b.n)) AS macd
    FROM days a JOIN days b ON a.ticker = b.ticker AND b.n <= a.n AND b.close IS NOT NULL GROUP BY ALL),
smoothed AS (
    SELECT a.ticker, a.n, a.macd, weighted_avg(b.macd, pow(8 / 10, a.n - b.n)) AS macd_signal
    FROM lines a JOIN lines b ON a.ticker = b.ticker AND b.n <= a.n GROUP BY ALL)
SELECT ticker, trade_date, open, high, low, close, coalesce(days.volume, 0) AS volume,
       if(count(close) OVER w20 = 20, avg(close) OVER w20, NULL) AS sma_20,
       if(count(close) OVER w50 = 50, avg(close) OVER w50, NULL) AS sma_50,
       if(count(close) OVER w200 = 200, avg(close) OVER w200, NULL) AS sma_200,
       if(n >= 14, 100 * sum(greatest(move, 0)) OVER w14 / nullif(sum(abs(move)) OVER w14, 0), NULL) AS rsi,
       macd, macd_signal, macd - macd_signal AS macd_histogram,
       sma_20 + 2 * stddev_samp(close) OVER w20 AS bb_upper, sma_20 - 2 * stddev_samp(close) OVER w20 AS bb_lower,
       if(count(days.volume) OVER w20 = 20, days.volume / nullif(avg(days.volume) OVER w20, 0), NULL) AS volume_ratio
FROM days LEFT JOIN smoothed USING (ticker, n)
WINDOW w14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING), w20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING),
       w50 AS (PARTITION BY ticker ORDER BY n ROWS 49 PRECEDING), w200 AS (PARTITION BY ticker ORDER BY n ROWS 199 PRECEDING)
QUALIFY close IS NOT NULL
