SELECT account_id, 1 - equity_value / peak AS max_drawdown, time AS trough_time, equity_value AS trough_equity,
       peak AS peak_equity
FROM (SELECT *, max(equity_value) OVER (PARTITION BY account_id ORDER BY time) AS peak
      FROM equity_points WHERE equity_value IS NOT NULL AND time <= $as_of)
WHERE peak > 0 QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY max_drawdown DESC, time) = 1
