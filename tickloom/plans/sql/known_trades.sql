SELECT DISTINCT * FROM trades WHERE time <= $as_of
