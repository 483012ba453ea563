SELECT * EXCLUDE (state, drift) FROM {{forecast_settlement}} WHERE state = 'settled'
