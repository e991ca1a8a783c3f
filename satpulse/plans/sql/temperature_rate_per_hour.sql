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
)
SELECT satellite_id, interval_60_min, temperature_c, hours AS hours_since_previous,
       CASE WHEN isnan((temperature_c - prev_t) / hours) THEN (temperature_c - prev_t) / hours
            ELSE CAST(round(CAST(CAST((temperature_c - prev_t) / hours AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DOUBLE)
       END AS rate_per_hour
FROM (SELECT *, lag(temperature_c) OVER w AS prev_t,
             CAST((epoch_us(interval_60_min) - epoch_us(lag(interval_60_min) OVER w)) / 3600000000 AS BIGINT) AS hours
      FROM hourly WINDOW w AS (PARTITION BY satellite_id ORDER BY interval_60_min))
