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
)
SELECT * FROM speed_mart
