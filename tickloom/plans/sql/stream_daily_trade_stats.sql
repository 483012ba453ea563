SELECT * FROM {{daily_trade_stats}}
