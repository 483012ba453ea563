-- The readings left once the fallback sources have given way, with each source's rank.
SELECT *, list_position(['flatfeed', 'seriesfeed', 'listfeed', 'mapfeed', 'eodfeed', 'keyedfeed'], source) AS preference
FROM {{quote_readings}}
QUALIFY preference <= 3 OR preference = min(preference) FILTER (preference > 3) OVER (PARTITION BY poll_time, ticker)
