WITH newest AS (
    FROM signals WHERE time BETWEEN $as_of - INTERVAL 7 DAY AND $as_of
    QUALIFY row_number() OVER (PARTITION BY feed, ticker ORDER BY time DESC, signal_id DESC) = 1)
SELECT ticker, if(s.feed IS NULL, p.sentiment, s.sentiment) AS sentiment, coalesce(s.feed, p.feed) AS sentiment_feed,
       p.expected_gain
FROM (FROM newest WHERE feed = 'sentiment') s FULL JOIN (FROM newest WHERE feed = 'picks') p USING (ticker)
