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
usable AS (
    SELECT * FROM hourly WHERE satellite_id IS NOT NULL AND temperature_c IS NOT NULL AND NOT isnan(temperature_c)
),
pairs AS (
    SELECT a.satellite_id, b.satellite_id AS peer_id, count(*) AS shared_hours,
           round(corr(a.temperature_c, b.temperature_c), 12) AS similarity
    FROM usable a JOIN usable b ON a.interval_60_min = b.interval_60_min AND a.satellite_id <> b.satellite_id
    GROUP BY 1, 2
    HAVING count(*) >= 24 AND min(a.temperature_c) < max(a.temperature_c) AND min(b.temperature_c) < max(b.temperature_c)
)
SELECT satellite_id, place, peer_id, similarity, shared_hours
FROM (SELECT *, (row_number() OVER (PARTITION BY satellite_id ORDER BY similarity DESC, peer_id))::INTEGER AS place FROM pairs)
WHERE place <= 3
