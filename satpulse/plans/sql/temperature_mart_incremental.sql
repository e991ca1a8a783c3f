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
combined AS (
    SELECT satellite_id, (interval_60_min AT TIME ZONE 'UTC') AS interval_60_min, temperature_c FROM temperature_hourly s
    WHERE NOT EXISTS (SELECT 1 FROM hourly h WHERE h.satellite_id IS NOT DISTINCT FROM s.satellite_id
                                              AND h.interval_60_min = (s.interval_60_min AT TIME ZONE 'UTC'))
    UNION ALL SELECT * FROM hourly
)
SELECT satellite_id, interval_60_min, temperature_c,
       round(temperature_c - lag(temperature_c) OVER (PARTITION BY satellite_id ORDER BY interval_60_min), 2) AS grad
FROM combined
