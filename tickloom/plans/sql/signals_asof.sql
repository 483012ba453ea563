WITH winners AS (FROM signals QUALIFY signal_id = max(signal_id) OVER (PARTITION BY feed, ticker, time))
SELECT b.ticker, b.time, b.close, s.sentiment, s.time AS sentiment_time, p.expected_gain, p.time AS pick_time
FROM bars b
ASOF LEFT JOIN (FROM winners WHERE feed = 'sentiment') s ON s.ticker = b.ticker AND s.time <= b.time
ASOF LEFT JOIN (FROM winners WHERE feed = 'picks') p ON p.ticker = b.ticker AND p.time <= b.time
