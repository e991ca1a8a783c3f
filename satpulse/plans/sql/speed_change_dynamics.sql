WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
),
buckets AS (
    SELECT satellite_id, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start,
           avg(metrics.speed_km_s) AS avg_speed, max(metrics.speed_km_s) AS max_speed, min(metrics.speed_km_s) AS min_speed
    FROM canonical WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT satellite_id, bucket_start, avg_speed,
       avg_speed - lag(avg_speed) OVER w AS avg_change,
       CAST((epoch_us(bucket_start) - epoch_us(lag(bucket_start) OVER w)) / 60000000 AS BIGINT) AS minutes_since_previous
FROM buckets WINDOW w AS (PARTITION BY satellite_id ORDER BY bucket_start)
