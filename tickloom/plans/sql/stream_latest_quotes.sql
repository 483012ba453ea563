SELECT ticker, time, close AS price, change, change_pct, sources_used FROM {{consensus_quotes}}
QUALIFY time = max(time) OVER (PARTITION BY ticker)
