SELECT ticker, arg_max(close, time) AS price FROM bars WHERE close IS NOT NULL AND time <= $as_of GROUP BY ticker
