SELECT satellite_id, "interval", avg_speed, max_speed, min_speed, 1::INTEGER AS row_number
FROM speed_quarter_hourly WHERE min_speed < 7.4 OR max_speed > 8.0
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY "interval" DESC) = 1
