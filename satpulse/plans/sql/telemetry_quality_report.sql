WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
)
SELECT satellite_id, count(*) AS rows,
       count(*) - count(DISTINCT (coalesce(satellite_id, chr(0)), coalesce(timestamp, chr(0)), coalesce(metrics::VARCHAR, chr(0)), coalesce(status, chr(0)))) AS repeat_rows,
       count(*) FILTER (WHERE ts IS NULL) AS bad_timestamp,
       count(*) FILTER (WHERE metrics IS NULL) AS null_metrics,
       count(*) FILTER (WHERE metrics IS NOT NULL AND (
           metrics.altitude_km IS NULL OR isnan(metrics.altitude_km) OR metrics.speed_km_s IS NULL OR isnan(metrics.speed_km_s)
           OR metrics.battery_voltage IS NULL OR isnan(metrics.battery_voltage) OR metrics.temperature_c IS NULL
           OR isnan(metrics.temperature_c) OR metrics.solar_flux IS NULL OR isnan(metrics.solar_flux))) AS null_readings,
       count(*) FILTER (WHERE status IS NULL) AS null_status
FROM canonical GROUP BY satellite_id
