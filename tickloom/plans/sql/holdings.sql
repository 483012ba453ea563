SELECT DISTINCT * FROM position_history WHERE time <= $as_of QUALIFY time = max(time) OVER (PARTITION BY account_id)
