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
mart_rows AS (
    SELECT 'high_temperature' AS rule, satellite_id, bucket, temperature_c AS low, temperature_c AS high,
           coalesce(temperature_c > 55, false) AS fired
    FROM temperature_mart
    UNION ALL
    SELECT 'rapid_temperature_change', satellite_id, bucket, grad, grad, coalesce(abs(grad) > 6, false)
    FROM temperature_mart
    UNION ALL
    SELECT 'speed_out_of_band', satellite_id, bucket, min_speed, max_speed,
           coalesce(min_speed < 7.4 OR max_speed > 8.0, false)
    FROM speed_mart
),
numbered AS (
    SELECT *, row_number() OVER mart - row_number() OVER (PARTITION BY rule, satellite_id, fired ORDER BY bucket) AS island,
           lead(bucket) OVER mart AS following
    FROM mart_rows WINDOW mart AS (PARTITION BY rule, satellite_id ORDER BY bucket)
)
SELECT rule, satellite_id, min(bucket) AS first_bucket, max(bucket) AS last_bucket, count(*) AS buckets,
       min(low) AS lowest, max(high) AS highest, last(following ORDER BY bucket) AS recovered_at
FROM numbered WHERE fired GROUP BY rule, satellite_id, island
