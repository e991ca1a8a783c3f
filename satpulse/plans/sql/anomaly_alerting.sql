WITH report AS (
SELECT 1::INTEGER AS rule_order, 'high_temperature' AS rule, 'Overheating: hourly reading above the limit' AS description,
       satellite_id, interval_60_min, temperature_c, grad, NULL::VARCHAR AS "interval", NULL::DOUBLE AS avg_speed,
       NULL::DOUBLE AS max_speed, NULL::DOUBLE AS min_speed, 1::INTEGER AS row_number
FROM temperature_hourly WHERE temperature_c > 55
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY interval_60_min DESC) = 1
UNION ALL
SELECT 2, 'rapid_temperature_change', 'Thermal swing: reading far from the hour before',
       satellite_id, interval_60_min, temperature_c, grad, NULL, NULL, NULL, NULL, 1
FROM temperature_hourly WHERE abs(grad) > 6
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY interval_60_min DESC) = 1
UNION ALL
SELECT 3, 'speed_out_of_band', 'Orbital speed left its allowed band',
       satellite_id, NULL, NULL, NULL, "interval", avg_speed, max_speed, min_speed, 1
FROM speed_quarter_hourly WHERE min_speed < 7.4 OR max_speed > 8.0
QUALIFY row_number() OVER (PARTITION BY satellite_id ORDER BY "interval" DESC) = 1
),
cells AS (
    SELECT rule_order, rule, description, satellite_id,
           CASE WHEN rule = 'speed_out_of_band'
                THEN [coalesce(replace(replace(replace(satellite_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NULL'), coalesce(replace(replace(replace("interval", '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NULL'), CASE WHEN avg_speed IS NULL THEN 'NULL' WHEN isnan(avg_speed) THEN 'NaN' WHEN isinf(avg_speed) THEN CASE WHEN avg_speed > 0 THEN 'Infinity' ELSE '-Infinity' END ELSE CAST(CAST(CAST(avg_speed AS VARCHAR) AS DECIMAL(38, 6)) AS VARCHAR) END, CASE WHEN max_speed IS NULL THEN 'NULL' WHEN isnan(max_speed) THEN 'NaN' WHEN isinf(max_speed) THEN CASE WHEN max_speed > 0 THEN 'Infinity' ELSE '-Infinity' END ELSE CAST(CAST(CAST(max_speed AS VARCHAR) AS DECIMAL(38, 6)) AS VARCHAR) END,
                      CASE WHEN min_speed IS NULL THEN 'NULL' WHEN isnan(min_speed) THEN 'NaN' WHEN isinf(min_speed) THEN CASE WHEN min_speed > 0 THEN 'Infinity' ELSE '-Infinity' END ELSE CAST(CAST(CAST(min_speed AS VARCHAR) AS DECIMAL(38, 6)) AS VARCHAR) END, CAST(row_number AS VARCHAR)]
                ELSE [coalesce(replace(replace(replace(satellite_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 'NULL'), coalesce(strftime(interval_60_min AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), 'NULL'),
                      CASE WHEN temperature_c IS NULL THEN 'NULL' WHEN isnan(temperature_c) THEN 'NaN' WHEN isinf(temperature_c) THEN CASE WHEN temperature_c > 0 THEN 'Infinity' ELSE '-Infinity' END ELSE CAST(CAST(CAST(temperature_c AS VARCHAR) AS DECIMAL(38, 6)) AS VARCHAR) END, CASE WHEN grad IS NULL THEN 'NULL' WHEN isnan(grad) THEN 'NaN' WHEN isinf(grad) THEN CASE WHEN grad > 0 THEN 'Infinity' ELSE '-Infinity' END ELSE CAST(CAST(CAST(grad AS VARCHAR) AS DECIMAL(38, 2)) AS VARCHAR) END, CAST(row_number AS VARCHAR)] END AS cells,
           CASE WHEN rule = 'speed_out_of_band'
                THEN ['satellite_id', 'interval', 'avg_speed', 'max_speed', 'min_speed', 'row_number']
                ELSE ['satellite_id', 'interval_60_min', 'temperature_c', 'grad', 'row_number'] END AS names
    FROM report
),
exploded AS (
    SELECT rule, unnest(range(1, len(cells) + 1)) AS i, unnest(cells) AS c FROM cells
),
longest AS (
    SELECT rule, list(w ORDER BY i) AS ws FROM (SELECT rule, i, max(length(c)) AS w FROM exploded GROUP BY rule, i) GROUP BY rule
),
lines AS (
    SELECT cells.*, list_transform(generate_series(1, len(names)), lambda k: greatest(12, length(names[k]), ws[k])) AS widths
    FROM cells JOIN longest USING (rule)
),
rendered AS (
    SELECT rule_order, rule, description, satellite_id,
           array_to_string(list_transform(generate_series(1, len(names)), lambda k: rpad(names[k], CAST(widths[k] AS INTEGER), ' ')), ' ') AS header,
           array_to_string(list_transform(generate_series(1, len(cells)), lambda k: rpad(cells[k], CAST(widths[k] AS INTEGER), ' ')), ' ') AS line
    FROM lines
),
messages AS (
    SELECT rule_order, rule, description,
           '<pre>' || chr(10) || first(header) || chr(10)
               || string_agg(line, chr(10) ORDER BY satellite_id NULLS FIRST, line) || chr(10) || '</pre>' AS data
    FROM rendered GROUP BY rule_order, rule, description
)
SELECT rule_order, rule, description, data, description || chr(10) || data AS message FROM messages
