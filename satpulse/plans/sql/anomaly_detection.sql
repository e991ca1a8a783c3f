
SELECT 1::INTEGER AS rule_order, 'high_temperature' AS rule, 'Overheating: hourly reading above the limit' AS description,
       satellite_id, interval_60_min, temperature_c, grad, NULL::VARCHAR AS "interval", NULL::DOUBLE AS avg_speed,
       NULL::DOUBLE AS max_speed, NULL::DOUBLE AS min_speed, 1::INTEGER AS row_number
FROM temperature_hourly WHERE temperature_c > 55
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY interval_60_min DESC) = 1
UNION ALL
SELECT 2, 'rapid_temperature_change', 'Thermal swing: reading far from the hour before',
       satellite_id, interval_60_min, temperature_c, grad, NULL, NULL, NULL, NULL, 1
FROM temperature_hourly WHERE abs(grad) > 6
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY interval_60_min DESC) = 1
UNION ALL
SELECT 3, 'speed_out_of_band', 'Orbital speed left its allowed band',
       satellite_id, NULL, NULL, NULL, "interval", avg_speed, max_speed, min_speed, 1
FROM speed_quarter_hourly WHERE min_speed < 7.4 OR max_speed > 8.0
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY "interval" DESC) = 1
