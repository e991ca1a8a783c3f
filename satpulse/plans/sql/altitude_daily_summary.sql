WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
)
SELECT satellite_id, CAST(ts AS DATE) AS day, avg(metrics.altitude_km) AS mean_altitude,
       max(metrics.altitude_km) AS max_altitude, min(metrics.altitude_km) AS min_altitude, count(*) AS records
FROM canonical WHERE ts IS NOT NULL GROUP BY 1, 2
