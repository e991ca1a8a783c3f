WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
),
speed_mart AS (
    SELECT satellite_id, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket,
           max(metrics.speed_km_s) AS max_speed, min(metrics.speed_km_s) AS min_speed
    FROM canonical WHERE ts IS NOT NULL GROUP BY 1, 2
),
hourly AS (
    SELECT satellite_id, date_trunc('hour', ts) AS bucket,
           first(metrics.temperature_c ORDER BY ts, metrics.temperature_c NULLS FIRST) AS temperature_c
    FROM canonical WHERE ts IS NOT NULL GROUP BY 1, 2
),
temperature_mart AS (
    SELECT satellite_id, bucket, temperature_c,
           round(temperature_c - lag(temperature_c) OVER (PARTITION BY satellite_id ORDER BY bucket), 2) AS grad
    FROM hourly
),
violations AS (
    SELECT 'high_temperature' AS rule, satellite_id, bucket, INTERVAL 1 HOUR AS width, temperature_c AS value
    FROM temperature_mart WHERE temperature_c > 55
    UNION ALL
    SELECT 'rapid_temperature_change', satellite_id, bucket, INTERVAL 1 HOUR, grad
    FROM temperature_mart WHERE abs(grad) > 6
    UNION ALL
    SELECT 'speed_out_of_band', satellite_id, bucket, INTERVAL 15 MINUTE,
           CASE WHEN min_speed < 7.4 THEN min_speed ELSE max_speed END
    FROM speed_mart WHERE min_speed < 7.4 OR max_speed > 8.0
)
SELECT rule, v.satellite_id, bucket AS bucket_start, any_value(value) AS value, count(*) AS samples,
       count(*) FILTER (status = 'WARNING') AS warnings, min(metrics.battery_voltage) AS min_battery,
       avg(metrics.solar_flux) AS avg_solar_flux, avg(metrics.altitude_km) AS avg_altitude
FROM violations v
JOIN canonical c ON coalesce(v.satellite_id, '') = coalesce(c.satellite_id, '')
     AND (v.satellite_id IS NULL) = (c.satellite_id IS NULL)
     AND ts >= bucket - INTERVAL 1 HOUR AND ts < bucket + width
GROUP BY rule, v.satellite_id, bucket
