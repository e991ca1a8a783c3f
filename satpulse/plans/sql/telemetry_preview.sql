WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
)
SELECT CAST(row_number() OVER (ORDER BY ts, satellite_id NULLS FIRST, a NULLS FIRST, s NULLS FIRST, b NULLS FIRST,
                                   c NULLS FIRST, f NULLS FIRST, status NULLS FIRST) AS INTEGER) AS rank,
       satellite_id, ts, a AS altitude_km, s AS speed_km_s, b AS battery_voltage, c AS temperature_c,
       f AS solar_flux, status
FROM (SELECT satellite_id, ts, metrics.altitude_km AS a, metrics.speed_km_s AS s, metrics.battery_voltage AS b,
             metrics.temperature_c AS c, metrics.solar_flux AS f, status
      FROM canonical WHERE ts IS NOT NULL)
QUALIFY rank <= 5
