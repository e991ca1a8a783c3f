WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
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
),
quarters AS (
    SELECT satellite_id, time_bucket(INTERVAL 15 MINUTE, ts) AS start, min(metrics.speed_km_s) AS low, max(metrics.speed_km_s) AS high
    FROM canonical WHERE ts IS NOT NULL GROUP BY 1, 2
),
-- Every rule as a value that fires above its limit.
judged AS (
    SELECT 'high_temperature' AS rule, satellite_id, interval_60_min AS start, INTERVAL 1 HOUR AS long, temperature_c AS v FROM temperature_mart
    UNION ALL SELECT 'rapid_temperature_change', satellite_id, interval_60_min, INTERVAL 1 HOUR, abs(grad) FROM temperature_mart
    UNION ALL SELECT 'speed_too_low', satellite_id, start, INTERVAL 15 MINUTE, low FROM quarters
    UNION ALL SELECT 'speed_too_high', satellite_id, start, INTERVAL 15 MINUTE, high FROM quarters
),
counted AS (
    SELECT j.rule, j.satellite_id, j.start, j.v, count(*) AS samples, count(*) FILTER (c.status = 'WARNING') AS warnings
    FROM judged j JOIN canonical c
      ON c.satellite_id IS NOT DISTINCT FROM j.satellite_id AND time_bucket(j.long, c.ts) = j.start
    GROUP BY ALL
),
steps AS (
    SELECT 'high_temperature' AS rule, unnest(range(500, 701, 10)) AS tenths
    UNION ALL SELECT 'rapid_temperature_change', unnest(range(30, 121, 10))
    UNION ALL SELECT 'speed_too_low', unnest(range(70, 76))
    UNION ALL SELECT 'speed_too_high', unnest(range(78, 84))
),
tried AS (
    SELECT s.rule, s.tenths, c.* EXCLUDE (rule),
           coalesce(CASE WHEN s.rule = 'speed_too_low' THEN v < s.tenths / 10.0::DOUBLE ELSE v > s.tenths / 10.0::DOUBLE END, false) AS fires
    FROM steps s LEFT JOIN counted c ON c.rule = s.rule
)
SELECT rule, (tenths / 10.0)::DECIMAL(4, 1) AS alert_limit, count(*) FILTER (fires) AS buckets,
       count(DISTINCT coalesce('id ' || satellite_id, 'none')) FILTER (fires) AS satellites,
       coalesce(sum(samples) FILTER (fires), 0)::BIGINT AS samples, coalesce(sum(warnings) FILTER (fires), 0)::BIGINT AS warnings,
       coalesce(sum(samples) FILTER (NOT fires), 0)::BIGINT AS other_samples,
       coalesce(sum(warnings) FILTER (NOT fires), 0)::BIGINT AS other_warnings
FROM tried GROUP BY rule, tenths
