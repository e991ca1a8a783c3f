WITH lines AS (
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
)
SELECT regexp_extract(source_file, '([^/]+)-[^/]*$', 1) AS station, CAST(ts AS DATE) AS day, count(*) AS lines,
       count(DISTINCT source_file) AS files, count(DISTINCT satellite_id) AS satellites
FROM loaded WHERE ts IS NOT NULL GROUP BY 1, 2
