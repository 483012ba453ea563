SELECT * EXCLUDE (bar_count) FROM {{candle_rollups}}
