WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
)
SELECT satellite_id, ts AS last_ts, metrics.altitude_km AS altitude_km, metrics.speed_km_s AS speed_km_s,
       metrics.battery_voltage AS battery_voltage, metrics.temperature_c AS temperature_c,
       metrics.solar_flux AS solar_flux, status, rows_at_last
FROM (SELECT *, count(*) OVER (PARTITION BY satellite_id, ts) AS rows_at_last FROM canonical WHERE ts IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY ts DESC, metrics.altitude_km NULLS FIRST,
    metrics.speed_km_s NULLS FIRST, metrics.battery_voltage NULLS FIRST, metrics.temperature_c NULLS FIRST,
    metrics.solar_flux NULLS FIRST, status NULLS FIRST) = 1
