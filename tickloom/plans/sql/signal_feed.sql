SELECT *, (count(*) OVER ())::INT AS total_insights
FROM (
    SELECT feed, (row_number() OVER (
               PARTITION BY feed
               ORDER BY time DESC, if(feed = 'picks', expected_gain, NULL) DESC NULLS FIRST,
                        if(feed = 'recommendations', score, NULL) DESC NULLS FIRST, signal_id))::INT AS place,
           signal_id, time, ticker, sentiment, expected_gain, score, reason
    FROM signals WHERE time <= $as_of AND feed IN ('picks', 'recommendations', 'sentiment'))
WHERE place <= 20
