SELECT * EXCLUDE (item) FROM {{history_offers}}
