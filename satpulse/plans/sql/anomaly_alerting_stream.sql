WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
),
speed_mart AS (
    SELECT satellite_id,
           strftime(b, '%Y-%m-%d %H:%M:%S') || ':' || strftime(b + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S') AS "interval",
           avg(metrics.speed_km_s) AS avg_speed, max(metrics.speed_km_s) AS max_speed, min(metrics.speed_km_s) AS min_speed
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS b FROM canonical WHERE ts IS NOT NULL)
    GROUP BY satellite_id, b
),
hourly AS (
    SELECT satellite_id, date_trunc('hour', ts) AS interval_60_min,
           first(metrics.temperature_c ORDER BY ts, metrics.temperature_c NULLS FIRST) AS temperature_c
    FROM canonical WHERE ts IS NOT NULL GROUP BY 1, 2
),
temperature_mart AS (
    SELECT satellite_id, interval_60_min, temperature_c,
           round(temperature_c - lag(temperature_c) OVER (PARTITION BY satellite_id ORDER BY interval_60_min), 2) AS grad
    FROM hourly
)

SELECT 1::INTEGER AS rule_order, 'high_temperature' AS rule, 'Overheating: hourly reading above the limit' AS description,
       satellite_id, interval_60_min, temperature_c, grad, NULL::VARCHAR AS "interval", NULL::DOUBLE AS avg_speed,
       NULL::DOUBLE AS max_speed, NULL::DOUBLE AS min_speed, 1::INTEGER AS row_number
FROM temperature_mart WHERE temperature_c > 55
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY interval_60_min DESC) = 1
UNION ALL
SELECT 2, 'rapid_temperature_change', 'Thermal swing: reading far from the hour before',
       satellite_id, interval_60_min, temperature_c, grad, NULL, NULL, NULL, NULL, 1
FROM temperature_mart WHERE abs(grad) > 6
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY interval_60_min DESC) = 1
UNION ALL
SELECT 3, 'speed_out_of_band', 'Orbital speed left its allowed band',
       satellite_id, NULL, NULL, NULL, "interval", avg_speed, max_speed, min_speed, 1
FROM speed_mart WHERE min_speed < 7.4 OR max_speed > 8.0
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY "interval" DESC) = 1
