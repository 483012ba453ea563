SELECT * FROM {{valid_readings}}
QUALIFY row_number() OVER (PARTITION BY poll_time, ticker, source ORDER BY payload_id DESC) = 1
