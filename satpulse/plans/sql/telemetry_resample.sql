WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
),
leaves AS (
    UNPIVOT (SELECT satellite_id, ts, metrics.altitude_km AS altitude_km, metrics.speed_km_s AS speed_km_s,
                    metrics.battery_voltage AS battery_voltage, metrics.temperature_c AS temperature_c,
                    metrics.solar_flux AS solar_flux
             FROM canonical WHERE ts IS NOT NULL AND satellite_id IS NOT NULL)
    ON altitude_km, speed_km_s, battery_voltage, temperature_c, solar_flux INTO NAME reading VALUE v
),
instants AS (
    SELECT satellite_id, reading, ts, avg(DISTINCT v) AS v FROM leaves WHERE NOT isnan(v) GROUP BY ALL
),
spans AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(v) OVER w AS next_v
    FROM instants WINDOW w AS (PARTITION BY satellite_id, reading ORDER BY ts)
),
whole AS (
    SELECT satellite_id, reading, ts AS minute, v FROM instants WHERE ts = date_trunc('minute', ts)
),
between_values AS (
    SELECT satellite_id, reading, minute, v + (next_v - v) * (epoch_us(minute) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)) AS v
    FROM (SELECT *, unnest(generate_series(date_trunc('minute', ts) + INTERVAL 1 MINUTE, next_ts, INTERVAL 1 MINUTE)) AS minute
          FROM spans WHERE next_ts <= ts + INTERVAL 5 MINUTE)
    WHERE minute < next_ts
)
SELECT satellite_id, minute,
       max(v) FILTER (reading = 'altitude_km') AS altitude_km, max(v) FILTER (reading = 'speed_km_s') AS speed_km_s,
       max(v) FILTER (reading = 'battery_voltage') AS battery_voltage,
       max(v) FILTER (reading = 'temperature_c') AS temperature_c, max(v) FILTER (reading = 'solar_flux') AS solar_flux
FROM (SELECT * FROM whole UNION ALL SELECT * FROM between_values)
GROUP BY satellite_id, minute
