WITH violations AS (
    SELECT 'high_temperature' AS rule, satellite_id, (interval_60_min AT TIME ZONE 'UTC') AS bucket_start, temperature_c AS value
    FROM temperature_hourly WHERE temperature_c > 55
    UNION ALL
    SELECT 'rapid_temperature_change', satellite_id, (interval_60_min AT TIME ZONE 'UTC'), grad
    FROM temperature_hourly WHERE abs(grad) > 6
    UNION ALL
    SELECT 'speed_out_of_band', satellite_id, strptime(substr("interval", 1, 19), '%Y-%m-%d %H:%M:%S'),
           CASE WHEN min_speed < 7.4 THEN min_speed ELSE max_speed END
    FROM speed_quarter_hourly WHERE min_speed < 7.4 OR max_speed > 8.0
)
SELECT * FROM violations
