WITH canonical AS (
    SELECT satellite_id,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status, timestamp
    FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t FROM telemetry_raw)
),
lines AS (
    SELECT source_file, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
    FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy FROM telemetry_lines) WHERE copy = 1
),
tagged AS (
    SELECT *, CASE WHEN line IS NULL OR t = '' THEN 'empty'
                   WHEN NOT coalesce(json_valid(t), false) OR json_type(t) <> 'OBJECT' THEN 'malformed' END AS reason
    FROM lines
),
parsed AS (
    SELECT source_file, line_no,
           json_extract_string(t, '$.satellite_id') AS satellite_id,
           regexp_replace(json_extract_string(t, '$.timestamp'), '^\s+|\s+$', '', 'g') AS ts_text,
           CASE WHEN json_type(t, '$.metrics') = 'OBJECT' THEN {
               'altitude_km': try_cast(trim(json_extract_string(t, '$.metrics.altitude_km')) AS DOUBLE),
               'speed_km_s': try_cast(trim(json_extract_string(t, '$.metrics.speed_km_s')) AS DOUBLE),
               'battery_voltage': try_cast(trim(json_extract_string(t, '$.metrics.battery_voltage')) AS DOUBLE),
               'temperature_c': try_cast(trim(json_extract_string(t, '$.metrics.temperature_c')) AS DOUBLE),
               'solar_flux': try_cast(trim(json_extract_string(t, '$.metrics.solar_flux')) AS DOUBLE)} END AS metrics,
           json_extract_string(t, '$.status') AS status
    FROM tagged WHERE reason IS NULL
),
loaded AS (
    SELECT source_file, line_no, satellite_id,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\d{2}:\d{2})$') THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS ts,
           metrics, status
    FROM parsed
),
samples AS (
    SELECT satellite_id, ts, first(metrics ORDER BY metrics.altitude_km NULLS FIRST, metrics.speed_km_s NULLS FIRST,
               metrics.battery_voltage NULLS FIRST, metrics.temperature_c NULLS FIRST, metrics.solar_flux NULLS FIRST,
               status NULLS FIRST) AS m,
           first(status ORDER BY metrics.altitude_km NULLS FIRST, metrics.speed_km_s NULLS FIRST,
               metrics.battery_voltage NULLS FIRST, metrics.temperature_c NULLS FIRST, metrics.solar_flux NULLS FIRST,
               status NULLS FIRST) AS status
    FROM canonical WHERE satellite_id IS NOT NULL AND ts IS NOT NULL GROUP BY satellite_id, ts
),
around AS (
    SELECT l.source_file, l.line_no, l.satellite_id, l.ts, b.ts AS before_ts, a.ts AS after_ts
    FROM loaded l
    ASOF LEFT JOIN samples b ON l.satellite_id = b.satellite_id AND l.ts >= b.ts
    ASOF LEFT JOIN samples a ON l.satellite_id = a.satellite_id AND l.ts <= a.ts
),
nearest AS (
    SELECT source_file, line_no, satellite_id, ts,
           CASE WHEN before_ts IS NULL OR after_ts - ts < ts - before_ts THEN after_ts ELSE before_ts END AS nearest_ts
    FROM around
)
SELECT source_file, line_no, n.satellite_id, n.ts, nearest_ts,
       (epoch_us(nearest_ts) - epoch_us(n.ts)) / 1e6 AS seconds_apart,
       m.altitude_km, m.speed_km_s, m.battery_voltage, m.temperature_c, m.solar_flux, s.status
FROM nearest n LEFT JOIN samples s ON n.satellite_id = s.satellite_id AND n.nearest_ts = s.ts
