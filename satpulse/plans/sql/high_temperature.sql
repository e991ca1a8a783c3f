SELECT satellite_id, interval_60_min, temperature_c, grad, 1::INTEGER AS row_number
FROM temperature_hourly WHERE temperature_c > 55
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY interval_60_min DESC) = 1
